"""Locate and load pretrained tokenizers, and cache their results for frequent words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

from tokenizers import Tokenizer

_MAX_CACHED_WORD_LENGTH = 24


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(tokenizer_bytes: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only separates words, so words can be encoded independently."""

    def encode_ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return all(len(content.split()) == 1 for content in added_tokens) and all(
        encode_ids(f"{sep}of{sep}the{sep}{sep}.{sep}")
        == encode_ids("of") + encode_ids("the") + encode_ids(".")
        for sep in " \t\n\v\f\r"
    )


class WordCache:
    """Cache of results for roughly the first ``size`` short words seen, which covers frequent words."""

    def __init__(self, size: int = 400_000):
        self._size, self._known = size, {}

    def values_of(
        self, keys: list[str], compute: Callable[[list[str]], Iterable[Any]]
    ) -> list:
        """Return the result for each key, calling ``compute`` once on the deduplicated cache misses."""
        values = list(map(self._known.get, keys))
        missing_indices = [index for index, value in enumerate(values) if value is None]
        missing_keys = list(dict.fromkeys(map(keys.__getitem__, missing_indices)))
        computed = dict(zip(missing_keys, compute(missing_keys), strict=True))
        for index in missing_indices:
            values[index] = computed[keys[index]]
        if len(self._known) < self._size:
            self._known |= {
                key: computed[key]
                for key in missing_keys
                if len(key) <= _MAX_CACHED_WORD_LENGTH
            }
        return values

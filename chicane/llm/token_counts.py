"""Count tokens with a tokenizer's native library, using Arrow UDFs that return only the counts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from chicane.llm.batches import (
    LARGE_BATCH,
    append_columns,
    batch_by_bytes,
    text_or_empty,
)
from chicane.llm.vocabulary import WordCache, splits_on_whitespace, load_tokenizer
from chicane.llm.words import split_words

# Only a multi-word token can span a single space between two word characters.
_SAFE_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")
_PROBE_TEXT = "cut in the middle of it"


def split_text(text: str, segment_chars: int, keep_space: bool) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start() if keep_space else boundary.end()
    yield text[start:]


class TokenCounter:
    """Token counter built from the bytes of a ``tokenizers`` .json or ``sentencepiece`` .model file."""

    def __init__(
        self, tokenizer_bytes: bytes, suffix: str, batch_bytes: int, segment_chars: int
    ):
        self._batch_bytes = batch_bytes
        self._segment_chars = segment_chars
        self._known_words = WordCache()
        if suffix == ".model":
            model = SentencePieceProcessor(model_proto=tokenizer_bytes)
            self._encode = partial(model.encode, num_threads=1)
            self._by_word, encode_ids = False, model.encode
            pieces = model.id_to_piece(list(range(len(model))))
            has_multiword_tokens = any(
                _SAFE_BOUNDARY.search(piece.replace("▁", " ")) for piece in pieces
            )
        else:
            tokenizer = load_tokenizer(tokenizer_bytes)
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )
            self._by_word = splits_on_whitespace(tokenizer)
            added_tokens = tokenizer.get_added_tokens_decoder().values()
            has_multiword_tokens = any(
                token.rstrip or " " in token.content.lstrip() for token in added_tokens
            )

            def encode_ids(text: str) -> list[int]:
                return tokenizer.encode(text, add_special_tokens=False).ids

        # Some tokenizers need the space kept at a split and some add it back themselves.
        # Others cannot handle split text at all.
        self._ways_to_cut = [
            keep_space
            for keep_space in (True, False)
            if not has_multiword_tokens
            if sum(map(encode_ids, split_text(_PROBE_TEXT, 1, keep_space)), [])
            == encode_ids(_PROBE_TEXT)
        ]

    def _lengths(self, segments: list[str]) -> Iterator[int]:
        for batch in batch_by_bytes(
            [pa.array(segments, pa.string())], self._batch_bytes
        ):
            yield from map(
                len, self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            )

    def _segments(self, text: str) -> list[str]:
        if not self._ways_to_cut:
            return [text]
        return list(split_text(text, self._segment_chars, self._ways_to_cut[0]))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        If the tokenizer splits on all whitespace, each distinct word is encoded only once.
        """
        if self._by_word:
            words = split_words(texts)
            distinct_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
            lengths = np.array(
                self._known_words.values_of(distinct_words, self._lengths)
            )[words.ids]
            text_indices = words.text
        else:
            segments_per_text = list(map(self._segments, texts.to_pylist()))
            lengths = list(
                self._lengths(
                    [segment for segments in segments_per_text for segment in segments]
                )
            )
            text_indices = np.repeat(
                np.arange(len(texts)), list(map(len, segments_per_text))
            )
        return np.bincount(text_indices, lengths, len(texts)).astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    batch_bytes: int = 1 << 18,
    segment_chars: int = 8192,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, without adding special tokens.

    Long texts are split at safe boundaries roughly every ``segment_chars`` and encoded in batches
    of about ``batch_bytes``; neither setting affects the counts. A span with no safe boundary is
    encoded unsplit, as is every text if the tokenizer has multi-word tokens. Null and empty texts
    count as 0. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten. Empty input returns an empty DataFrame.
    """
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    tokenizer_bytes = path.read_bytes()
    suffix = path.suffix

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        counter = None
        for texts in batches:
            counter = counter or TokenCounter(
                tokenizer_bytes, suffix, batch_bytes, segment_chars
            )
            yield [counter.count(texts)]

    text = text_or_empty("text")
    docs_with_bytes = docs.withColumn("n_bytes", octet_length(text).cast("long"))
    return append_columns(
        docs_with_bytes, text, "n_tokens long", count_batches, LARGE_BATCH
    )

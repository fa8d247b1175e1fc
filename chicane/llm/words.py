"""Vectorised word splitting and line statistics for batches of texts.

A word is a run of characters other than ASCII whitespace. A line ends at a line feed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch, in order.

    ``ids`` holds each word's index in ``vocabulary``, and ``text`` the index of its source text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), text_indices
    )


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as consecutive IDs starting at 0, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each ID. ``ids`` must come from :func:`dense_ids`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return dense_ids(left << 32 | right)


def _in_repeated_window(ids: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions inside any window of ``window_size`` IDs that is repeated."""
    window_ids, span = ids, 1
    while span < window_size:
        step = min(span, window_size - span)
        window_ids = _pair_ids(window_ids[:-step], window_ids[step:])
        span = span + step
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    mask = np.zeros(len(ids), bool)
    for shift in range(window_size):
        mask[shift : shift + len(is_repeated)] |= is_repeated
    return mask


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = raw_bytes(vocabulary)

    def count_chars(characters: bytes) -> np.ndarray:
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters)] = True
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    lengths = pc.utf8_length(vocabulary).to_numpy()
    return {
        "chars": lengths,
        "symbols": count_chars(SYMBOLS),
        "digits": count_chars(b"0123456789"),
        "stops": count_chars(b".,;:"),
        "exclamations": count_chars(b"!?"),
        "short": lengths <= 3,
        "shouted": np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 2),
    }


class LineStats(NamedTuple):
    """The non-blank lines of a batch, with each line's source text index and feature counts.

    ``counts`` holds the number of ``words``; their ``chars``, ``symbols``, ``digits``, ``stops``
    and ``exclamations``; and the number of words that are ``short``, ``shouted`` (all caps),
    ``fresh`` (first occurrence in the text), ``stuttered`` (equal to the previous word) or
    ``repeated`` (in a 5-gram that occurs more than once in the text). ``duplicate`` is 1 if the
    line equals an earlier line of the same text.
    """

    content: pa.Array
    text: np.ndarray
    counts: dict[str, np.ndarray]
    n_texts: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-line ``values`` by text, or count the lines of each text if omitted."""
        return np.bincount(self.text, values, self.n_texts).astype(np.int64)


def compute_line_stats(texts: pa.Array) -> LineStats:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    words = split_words(lines)
    # Scope word IDs to their text so that windows and repeats never match across texts.
    ids = _pair_ids(text_indices[words.text], words.ids)
    features = {
        name: values[words.ids]
        for name, values in _compute_word_features(words.vocabulary).items()
    }
    features["fresh"] = is_first_occurrence(ids)
    features["stuttered"] = np.diff(ids, prepend=-1) == 0
    features["repeated"] = _in_repeated_window(ids, REPEAT_WINDOW)

    line_starts = np.flatnonzero(np.diff(words.text, prepend=-1))
    lines = lines.take(words.text[line_starts])
    text_indices = text_indices[words.text[line_starts]]
    counts = {
        name: np.add.reduceat(values, line_starts, dtype=np.int64)
        for name, values in features.items()
    }
    counts["words"] = np.diff(line_starts, append=len(ids))
    counts["duplicate"] = 1 - is_first_occurrence(
        _pair_ids(text_indices, dense_ids(lines))
    )
    return LineStats(lines, text_indices, counts, len(texts))

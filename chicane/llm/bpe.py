"""Byte-pair encoding (BPE) and decoding, with merges driven by a segment tree over pair ranks.

Text is split into pieces by the tokenizer file's normaliser and pre-tokeniser, so the Unicode
rules match those the vocabulary was trained with. Merging is implemented in this package.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from chicane.llm.batches import (
    LARGE_BATCH,
    append_columns,
    to_list_array,
    lengths_to_offsets,
    text_or_empty,
)
from chicane.llm.merging import GAP, MergeTable
from chicane.llm.vocabulary import WordCache, splits_on_whitespace, load_tokenizer
from chicane.llm.words import split_words

_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)

# Tokenizer files assume Unicode character classes, which differ from those of the ``re`` module.
_WORD_CHARACTER = regex.compile(r"\w")
_SPACES_AFTER, _SPACES_BEFORE = map(
    regex.compile, [r"\p{White_Space}*", r"(?r)\p{White_Space}*"]
)

# A plain word (the fast path) is a run of Latin letters, optionally followed by common punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?")#$%&*'


class AddedTokens:
    """Leftmost-longest matcher for added tokens, whose content is first passed to ``normalize``.

    A token may strip adjacent whitespace, or match only when no word character is next to it.
    """

    def __init__(
        self, tokens: dict[int, AddedToken], normalize: Callable[[str], str] = str
    ):
        self._tokens = tokens
        self.ids = {normalize(token.content): i for i, token in tokens.items()}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self._any = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def cut(
        self, text: str, split_segment: Callable[[str], Sequence[str | int]]
    ) -> list[str | int]:
        """Replace added tokens with their ids and apply ``split_segment`` to the remaining text."""
        pieces: list[str | int] = []
        cursor = 0
        for match in self._any.finditer(text):
            token_id, (start, stop) = self.ids[match[0]], match.span()
            token = self._tokens[token_id]
            adjacent_chars = text[start - 1 : start] + text[stop : stop + 1]
            if token.single_word and _WORD_CHARACTER.search(adjacent_chars):
                continue
            if token.lstrip:
                start = _SPACES_BEFORE.match(text, endpos=start).start()
            pieces += [*split_segment(text[cursor:start]), token_id]
            cursor = _SPACES_AFTER.match(text, stop).end() if token.rstrip else stop
        return [*pieces, *split_segment(text[cursor:])]


class PreTokenizer:
    """Splits text into pieces for BPE merging, replacing each added token with its id."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().items()
        self._verbatim = AddedTokens(
            {i: token for i, token in added_tokens if not token.normalized}
        )
        normalized_tokens = {i: token for i, token in added_tokens if token.normalized}
        self._normal = AddedTokens(normalized_tokens, self._normalize)
        self.added = self._verbatim.ids | self._normal.ids
        # Fast path: translate plain words per character, but only if that matches the tokenizer.
        self._spelling = {
            ord(c): "".join(self._split(self._normalize(c))) for c in _LETTERS
        }
        self._plain = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
        fast_path_matches = self._pieces(_LETTERS + _PUNCTUATION) == [
            _LETTERS.translate(self._spelling),
            _PUNCTUATION,
        ]
        if not fast_path_matches or any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in self.added
        ):
            self._plain = None

    def _split(self, text: str) -> list[str]:
        splits = (
            self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        )
        return [piece for piece, _ in splits if piece]

    def _pieces(self, text: str) -> list[str | int]:
        return self._normal.cut(self._normalize(text), self._split)

    def cut(self, text: str) -> Sequence[str | int]:
        if self._plain and (match := self._plain.fullmatch(text)):
            letters = match[1].translate(self._spelling)
            return (letters, match[2]) if match[2] else (letters,)
        return self._verbatim.cut(text, self._pieces)


class BpeCodec:
    """Encodes and decodes Arrow arrays using the contents of a ``tokenizers`` JSON file."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        tokenizer = load_tokenizer(definition)
        self._cutter = PreTokenizer(tokenizer)
        self._decoder = tokenizer.decoder
        self._by_word = splits_on_whitespace(tokenizer)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {i: token for token, i in (vocab | self._cutter.added).items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )
        self._inner_ids = _build_letter_id_lookup(vocab, "")
        self._last_ids = _build_letter_id_lookup(vocab, suffix)
        self._known_words = WordCache()

    def _spelt(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and piece index of each in-vocabulary character and added token."""
        added_ids = {
            index: piece for index, piece in enumerate(pieces) if isinstance(piece, int)
        }
        piece_texts = [" " if isinstance(piece, int) else piece for piece in pieces]
        lengths = np.fromiter(map(len, piece_texts), np.int64, len(pieces))
        code_points = np.frombuffer("".join(piece_texts).encode("utf-32-le"), "<i4")
        last_indices = lengths.cumsum() - 1
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[last_indices] = self._last_ids.take(
            code_points[last_indices], mode="clip"
        )
        symbols[last_indices[list(added_ids)]] = list(added_ids.values())
        in_vocab = symbols != GAP
        return symbols[in_vocab], np.repeat(np.arange(len(pieces)), lengths)[in_vocab]

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        """Encode each text and return its token ids as packed 32-bit integers."""
        pieces_per_text = list(map(self._cutter.cut, texts))
        symbols, piece_indices = self._spelt(list(chain.from_iterable(pieces_per_text)))
        merged = self._merges.apply(symbols, np.bincount(piece_indices))
        is_token = merged != GAP
        packed = merged[is_token].astype(np.int32).tobytes()
        byte_offsets = 4 * np.searchsorted(
            piece_indices[is_token], lengths_to_offsets(list(map(len, pieces_per_text)))
        )
        return [packed[start:stop] for start, stop in pairwise(byte_offsets.tolist())]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        If the tokenizer splits on whitespace, each distinct word is encoded only once.
        """
        if not self._by_word:
            return _unpack_token_ids(self._packed_ids(texts.to_pylist()))
        words = split_words(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = _unpack_token_ids(
            self._known_words.values_of(distinct_words, self._packed_ids)
        ).take(words.ids)
        lengths = np.bincount(words.text, pc.list_value_length(encoded), len(texts))
        return to_list_array(encoded.flatten(), lengths)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens.

        If the tokenizer has no decoder, the tokens are joined with spaces.
        """
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        row_indices = np.repeat(
            np.arange(len(token_ids)), pc.list_value_length(token_ids).fill_null(0)
        )
        lengths = np.bincount(
            row_indices[np.asarray(tokens.is_valid())], minlength=len(token_ids)
        )
        token_lists = to_list_array(tokens.drop_null(), lengths)
        if self._decoder:
            return pa.array(
                map(self._decoder.decode, token_lists.to_pylist()), pa.string()
            )
        return pc.binary_join(token_lists, " ")


def _build_letter_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup array from code point to the id of that character plus ``suffix``.

    The last entry is a sentinel for out-of-vocabulary characters.
    """
    code_point_to_id = {
        ord(token[0]): i for token, i in vocab.items() if token and token[1:] == suffix
    }
    lookup = np.full(max(code_point_to_id, default=0) + 2, GAP)
    lookup[list(code_point_to_id)] = list(code_point_to_id.values())
    return lookup


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return to_list_array(np.frombuffer(b"".join(packed), np.int32), lengths)


def _read_definition(path: str | Path) -> bytes:
    definition = Path(path).read_bytes()
    model = json.loads(definition)["model"]
    if model.get("type") != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"{path} must define a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}."
        )
    return definition


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str | Path, decode: bool = False
) -> DataFrame:
    """Tokenise ``text`` into ``token_ids`` without truncation, and optionally add ``decoded``.

    No special tokens are added, but any that appear in a text are encoded as their ids. Null and
    empty texts produce empty arrays. Ties between pairs are merged leftmost first. All rows are
    preserved, including duplicates, and the new columns replace any with the same name. Empty
    input returns an empty DataFrame.
    """
    definition = _read_definition(tokenizer_path)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        codec = None
        for texts in batches:
            codec = codec or BpeCodec(definition)
            token_ids = codec.encode(texts)
            yield [token_ids, codec.decode(token_ids)] if decode else [token_ids]

    schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return append_columns(
        docs_df, text_or_empty("text"), schema, encode_batches, LARGE_BATCH
    )


def decode_ids(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping nulls and unknown ids."""
    definition = _read_definition(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        codec = BpeCodec(definition)
        return ([codec.decode(token_ids)] for token_ids in batches)

    return append_columns(
        df, col("token_ids").cast("array<int>"), "decoded string", decode_batches
    )

"""Test BPE and token counts against the reference libraries, using synthetic edge-case texts."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from chicane.llm import bpe, queries, token_counts
from chicane.llm.batches import batch_by_bytes
from chicane.llm.merging import GAP, MergeTable
from chicane.llm.vocabulary import WordCache, tokenizer_path
from tests.builders import collect_sorted
from tests.llm.samples import prose, read_rows, table

TEXT_FRAGMENTS = [
    *"aab  eist'.!1é\n\t\r\v\f\x00\x1c\x85\u00a0\u2003\u0301İΣßǅ中😀",
    *[
        "'ll",
        "'S",
        "ΟΔΟΣ",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
RNG = Random(1)
TEXTS = [
    "",
    " ",
    "a" * 20_000,
    prose(3, 3000),
    *("".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randint(1, 40))) for _ in range(400)),
]


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


@pytest.mark.parametrize("seed", range(5))
def test_merge_table_matches_naive_scan_for_leftmost_lowest_rank_pair(seed):
    rng = Random(seed)
    pairs = list({(rng.randrange(6), rng.randrange(6)) for _ in range(15)})
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = rng.choices(range(6), k=len(pairs))
    pieces = [rng.choices(range(6), k=length) for length in range(90)]
    expected = []
    for piece in map(list, pieces):
        while candidates := [
            (ranks[p], i) for i, p in enumerate(zip(piece, piece[1:])) if p in ranks
        ]:
            rank, pos = min(candidates)
            piece[pos : pos + 2] = [merged_ids[rank]]
        expected += piece
    merges = MergeTable(
        [(*pair, merged_id) for pair, merged_id in zip(pairs, merged_ids)]
    )
    merged = merges.apply(np.array(sum(pieces, [])), np.arange(90))
    assert merged[merged != GAP].tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_reference_tokenizer(name):
    codec = bpe.BpeCodec(tokenizer_path(name).read_bytes())
    ids = codec.encode(pa.array(TEXTS))
    round_trips = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert list(round_trips) == list(map(load_reference_tokenizer(name), TEXTS))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_added_tokens_are_matched_in_normalized_text(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.add_tokens(["<Mask>", "ab.", "ab.a", "e\u0301!", "text|>a"])
    texts = [*TEXTS, "a<MASK>b <mask> <Mask>", "AB.A é! ab.", "<|endoftext|>a"]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    codec = bpe.BpeCodec(tokenizer.to_str().encode())
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "names", ["single_word", "lstrip", "rstrip", "single_word lstrip rstrip"]
)
def test_context_sensitive_added_tokens_match_reference_tokenizer(name, names):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    options = dict.fromkeys(names.split(), True)
    tokenizer.add_tokens([AddedToken("<m>", normalized=False, **options)])
    tokenizer.add_tokens([AddedToken("q1", normalized=True, **options)])
    rng = Random(2)
    fragments = [*TEXT_FRAGMENTS, *"_²Ⓐ\u200d", *["<m>", "q1", "Q1", " "] * 5]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1000)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        bpe.BpeCodec(tokenizer.to_str().encode()).encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_counts(name):
    path = tokenizer_path(name)
    if path.suffix == ".model":
        expected = SentencePieceProcessor(model_file=str(path)).encode(TEXTS)
    else:
        expected = [ids for ids, _ in map(load_reference_tokenizer(name), TEXTS)]
    counter = token_counts.TokenCounter(path.read_bytes(), path.suffix, 2000, 3)
    assert counter.count(pa.array(TEXTS)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "content, rstrip", [("pit lane", False), ("lane ", False), ("lane", True)]
)
def test_text_is_not_split_inside_added_token(name, content, rstrip):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.add_tokens([AddedToken(content, rstrip=rstrip)])
    text = "the pit lane reopened " * 5
    counter = token_counts.TokenCounter(tokenizer.to_str().encode(), ".json", 2000, 1)
    expected = len(tokenizer.encode(text, add_special_tokens=False))
    assert counter.count(pa.array([text])).tolist() == [expected]


def test_balances_batches_by_bytes_and_splits_at_word_boundaries():
    texts = ["x" * size for size in (84, 84, 1000, 0, 84, 84)]
    assert [len(batch) for batch in batch_by_bytes([pa.array(texts)], 200)] == [
        2,
        1,
        2,
        1,
    ]
    segments = token_counts.split_text("ab cd  ef, gh ij", 2, keep_space=True)
    assert list(segments) == ["ab", " cd  ef, gh", " ij"]


def test_word_cache_recomputes_overflow_and_long_words():
    cache, calls = WordCache(size=4), []

    def double(keys):
        calls.append(keys)
        return [2 * key for key in keys]

    long_word = "x" * 100
    assert cache.values_of([*"abacd", long_word], double) == [
        "aa",
        "bb",
        "aa",
        "cc",
        "dd",
        2 * long_word,
    ]
    for _ in range(2):
        assert cache.values_of(["e", "a", long_word], double) == [
            "ee",
            "aa",
            2 * long_word,
        ]
    assert calls == [[*"abcd", long_word], ["e", long_word], ["e", long_word]]


def test_queries_match_reference_tokenizer(spark, small_dir):
    round_trip = load_reference_tokenizer(queries.TOKENIZER)
    digests = []
    counts = []
    for row in read_rows(small_dir, "documents"):
        ids, decoded = round_trip(row["text"])
        row_digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        digests.append((row["doc_id"], len(ids), *row_digests))
        counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
        )
    assert collect_sorted(queries.bpe_round_trip(spark, small_dir)) == sorted(digests)
    assert collect_sorted(queries.token_counts(spark, small_dir)) == sorted(counts)


def test_encodes_counts_and_decodes_edge_case_rows(spark):
    path = tokenizer_path(queries.TOKENIZER)
    round_trip = load_reference_tokenizer(queries.TOKENIZER)
    texts = [None, "", "Twice", "Twice", "é<|endoftext|>x", prose(4, 30_000)]
    docs_df = table(spark, [(None, text) for text in texts])
    result_df = bpe.decode_ids(
        bpe.encode_texts(token_counts.count_tokens(docs_df, path), path), path
    )
    rows = result_df.collect()
    assert sorted((row.token_ids, row.decoded) for row in rows) == sorted(
        map(round_trip, texts)
    )
    for row in rows:
        assert (row.n_tokens, row.n_bytes) == (
            len(row.token_ids),
            len((row.text or "").encode()),
        )
    invalid_ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(0, NULL, -1, 999999)) AS t(token_ids)"
    )
    assert collect_sorted(bpe.decode_ids(invalid_ids_df, path), "decoded") == [
        ("",),
        ("!",),
    ]
    assert (
        bpe.encode_texts(
            token_counts.count_tokens(table(spark, []), path), path
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_types(spark, tmp_path):
    (tmp_path / "unigram.json").write_text('{"model": {"type": "Unigram"}}')
    with pytest.raises(ValueError, match="BPE"):
        bpe.encode_texts(table(spark, []), tmp_path / "unigram.json")
    with pytest.raises(ValueError, match="neither"):
        token_counts.count_tokens(table(spark, []), tmp_path / "ranks.txt")

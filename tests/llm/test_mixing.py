"""Tests for source mixing: targets match an iterative reference and sources interleave evenly."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from chicane.llm import mixing, queries
from tests.builders import collect_sorted
from tests.llm.samples import prose, uses_python_udf, read_rows, table, split_words

SOURCES = ["hot"] * 6 + ["B", "a", "é", None]
DOCS = [
    *((n, prose(n, 5 + n % 40), SOURCES[n % 10]) for n in range(200)),
    (200, prose(0, 3000), "hot"),
    (201, None, "a"),
    (202, "", "empty"),
    (203, "one", "tiny"),
    (None, "no id", "a"),
    (None, "no id either", "a"),
    (5, "a shared id", "B"),
]


def expected_source_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 2 * sizes[s]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return sizes, targets


def assert_meets_targets(rows, docs):
    sizes, targets = expected_source_targets(docs)
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    sampled_tokens = Counter()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = table(spark, DOCS + DOCS[:3])
    return mixing.mix_sources(
        docs_df, mixing.cyclic_weights(3, 1, 2), 1.5, block_tokens=16
    )


def test_stored_documents_meet_source_targets(spark, small_dir):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(small_dir, "documents")
    ]
    result_df = queries.source_mix(spark, small_dir)
    assert_meets_targets(result_df.collect(), docs)
    assert not uses_python_udf(result_df)


def test_edge_case_documents_meet_source_targets(mix):
    assert_meets_targets(mixing.count_sampled_tokens(mix).collect(), DOCS)


def test_blocks_are_full_evenly_interleaved_and_deterministic(spark, mix):
    columns = ["slot", "block_offset", "place", "block", "n_tokens", "document.digest"]
    spans = collect_sorted(mix.spans, *columns)
    block_sizes = Counter()
    for slot, offset, source_idx, block, n_tokens, _ in spans:
        assert offset == block_sizes[slot, source_idx, block]
        block_sizes[slot, source_idx, block] += n_tokens
    block_counts = Counter(source_idx for _, source_idx, _ in block_sizes)
    seen = Counter()
    for n_slots, ((_, source_idx, block), tokens) in enumerate(
        block_sizes.items(), start=1
    ):
        assert block == seen[source_idx]
        seen[source_idx] += 1
        assert tokens == 16 or seen[source_idx] == block_counts[source_idx]
        assert all(
            abs(seen[i] - n_slots * block_counts[i] / len(block_sizes)) < 5
            for i in block_counts
        )
    reordered_df = table(spark, DOCS[::-1]).repartition(3)
    rerun = mixing.mix_sources(
        reordered_df, mixing.cyclic_weights(3, 1, 2), 1.5, block_tokens=16
    )
    assert collect_sorted(rerun.spans, *columns) == spans


def test_named_weights_sample_whole_documents(spark):
    docs_df = table(spark, [(n, prose(n, 10), "abc"[n % 3]) for n in range(30)] * 2)
    mix = mixing.mix_sources(
        docs_df, mixing.named_weights({"a": 5, "b": 1}), volume=0.8
    )
    mixed_df = mixing.materialize_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted(
        mixed_df.groupBy("source", "doc_id").count(), "source", "count"
    ) == [
        *[("a", 2)] * 10,
        *[("b", 1)] * 4,
    ]


def test_handles_empty_input_and_null_text(spark):
    assert (
        mixing.count_sampled_tokens(queries.training_mix(table(spark, []))).count() == 0
    )
    null_text_df = mixing.count_sampled_tokens(
        queries.training_mix(table(spark, [(1, None)]))
    )
    assert collect_sorted(null_text_df, "doc_id", "size", "target", "taken") == [
        (1, 0, 0.0, 0)
    ]

"""Test the Jaccard similarity join and connected components against brute-force references."""

from __future__ import annotations

import string
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa

from chicane.llm import jaccard, queries, shingles
from chicane.llm.components import connected_components
from chicane.operators import skew
from tests.builders import collect_sorted
from tests.llm.samples import prose, read_rows, table, split_words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def connected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(docs):
    sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= 75 * len(sets[a] | sets[b])
    )
    component_ids = connected_component_ids(sets, edges)
    return sorted(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in sets.items()
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", f"z{seed}"])
    return " ".join(words)


def make_edge_case_docs():
    """Build near-threshold clusters, a transitive chain, shared passages, ties and short texts."""
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(apply_random_edits(prose(n % 3, 70), n, 1 + n % 4) for n in range(150)),
        *(" ".join(words[start : start + 44]) for start in range(0, 200, 5)),
        *(f"{prose(50, 40)} {prose(100 + n, n)}" for n in range(1, 25)),
        *(" ".join(words[300 : 300 + length]) for length in (7, 8)),
        *(" ".join(words[320 : 320 + length]) for length in (18, 23)),
        *["One Two", "one\ttwo ", "one two three", "É", "é", None, "", " \n", None],
        *[
            prose(60, 30_000),
            prose(60, 30_000) + " more",
            prose(60, 300) + prose(61, 30_000),
        ],
    ]
    return list(zip(Random(0).sample(range(-50, 1000), len(texts)), texts))


def test_stored_documents_match_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert collect_sorted(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_clusters(docs)


def test_edge_cases_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(shingles, "SHINGLES_PER_TASK", 5000)
    docs = make_edge_case_docs()
    assert collect_sorted(
        jaccard.near_duplicate_groups(table(spark, docs))
    ) == brute_force_clusters(docs)


def test_deduplication_avoids_all_pairs_comparison_and_keeps_one_row_per_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    cluster = [(n, f"{prose(1)} end{n // 2}") for n in range(10, 1010)]
    edge_cases = [
        (None, prose(1)),
        (None, prose(2)),
        (3, prose(3)),
        (3, prose(4)),
        (5, None),
        (6, ""),
    ]
    docs_df = table(spark, cluster + edge_cases * 2)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_sorted(deduplicated_df, "doc_id", "text")) == Counter(
        [cluster[0], *edge_cases[1:]]
    )
    assert 500 <= sum(pair_counts) < 2000


def test_grouping_preserves_duplicate_and_null_ids_and_handles_empty_input(spark):
    docs = [(7, "a b"), (7, "a b"), (None, "A b"), (None, "c"), (None, None), (7, "d")]
    groups = collect_sorted(jaccard.near_duplicate_groups(table(spark, docs)))
    assert groups == [*[(7, 1, 7)] * 3, (None, 0, None), (None, 1, 7), (None, 1, None)]
    assert jaccard.near_duplicate_groups(table(spark, [])).count() == 0


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    nodes = Random(4).sample(range(10_000), 90)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((max(nodes[40:]), node) for node in nodes[40:]),
    ]
    edges_df = table(spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    roots = connected_components(
        edges_df.select("a", "b").repartition(4), edges_per_task=20
    )
    expected = connected_component_ids(nodes, edges)
    assert collect_sorted(roots.rows) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )

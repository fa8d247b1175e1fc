"""Test collision-counting LSH against brute-force nearest neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from chicane.llm import queries
from chicane.llm.neighbours import LshConfig, Shard, nearest_neighbours
from tests.builders import collect_sorted
from tests.llm.samples import read_rows, table

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def compute_recall(results, vectors, query_ids):
    """Return recall@5 against exact search, also asserting that scores and ranking are correct."""
    unit_vectors = {
        i: np.array(vector) / np.linalg.norm(vector) for i, vector in vectors.items()
    }
    hits = 0
    for query_id in query_ids:
        cosine = {
            i: (vector * unit_vectors[query_id]).sum()
            for i, vector in unit_vectors.items()
            if i != query_id
        }
        query_rows = [row for row in results if row[0] == query_id]
        assert [row[1] for row in query_rows] == [1, 2, 3, 4, 5]
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [cosine[row[2]] for row in query_rows], abs=1e-12
        )
        nearest = sorted(cosine, key=lambda i: (-cosine[i], i))[:5]
        hits += len({row[2] for row in query_rows} & set(nearest))
    return hits / (5 * len(query_ids))


def test_recall_on_stored_embeddings(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(small_dir, "embeddings")
    }
    result_df = queries.similar_vectors(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(
            collect_sorted(result_df), vectors, [i for i in vectors if i % 50 == 0]
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 24))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id < 40")
    result_df = nearest_neighbours(vectors_df, query_df, shard_rows=200, block_rows=15)
    assert (
        compute_recall(collect_sorted(result_df), dict(enumerate(matrix)), range(40))
        >= 0.95
    )


@pytest.mark.parametrize("dimension", [3, 64, 200])
def test_shard_search_has_high_recall_with_few_candidates(dimension):
    matrix = np.random.default_rng(3).normal(size=(4000, dimension))
    matrix += (
        np.repeat(np.random.default_rng(4).normal(size=(200, dimension)), 20, axis=0)
        * 1.2
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    shard = Shard(np.arange(4000), matrix, LshConfig())
    hits = 0
    n_candidates = 0
    for query_id in range(0, 4000, 100):
        ids, _ = shard.search(matrix[query_id], 5, query_id)
        hits += len(
            set(ids[:5]) & set(np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6])
        )
        n_candidates += len(ids)
    assert hits >= 0.95 * 200 and n_candidates < 0.1 * 40 * 4000


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (4, [-1.0, 0.0])] * 2,
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 5")
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]
    assert nearest_neighbours(table(spark, [], VECTOR_SCHEMA), vectors_df).count() == 0

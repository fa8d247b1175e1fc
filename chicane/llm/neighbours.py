"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Each vector is indexed in one shard of bounded size, and each block of queries is searched against
every shard. A shard stores one sorted array per random projection of its normalized vectors. A
query widens a window around its own projection in each array instead of rehashing at a larger
radius (virtual rehashing). Only vectors that fall into enough windows are scored exactly.
"""

from __future__ import annotations

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, size

from chicane.operators.ranking import top_n_per_group

# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0


class LshConfig(NamedTuple):
    """Settings for the random projections and search radius expansion.

    Each window has a half-width of ``window`` times the radius. The radius starts at
    ``first_radius`` and is multiplied by ``growth`` until it contains enough neighbours. The false
    negative rate is about ``miss_rate`` for a vector at that radius, and lower for closer ones.
    """

    projections: int = 128
    window: float = 1.2
    first_radius: float = 0.125
    growth: float = 2.0
    miss_rate: float = 0.05
    seed: int = 0

    def directions(self, dimension: int) -> np.ndarray:
        """Sample Gaussian directions, orthogonalized in groups to cut collision count variance."""
        rng = np.random.default_rng(self.seed)
        group_size = min(dimension, self.projections)
        samples = rng.standard_normal(
            (math.ceil(self.projections / group_size), dimension, group_size)
        )
        axes = np.linalg.qr(samples)[0] * np.linalg.norm(samples, axis=1, keepdims=True)
        return np.hstack(axes).T[: self.projections]

    def threshold(self) -> int:
        """Return the minimum collision count for a vector to be scored exactly."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        mean = self.projections * collision_prob
        return max(
            1,
            int(
                NormalDist(mean, math.sqrt(mean * (1 - collision_prob))).inv_cdf(
                    self.miss_rate
                )
            ),
        )


class Shard:
    """An in-memory LSH index of sorted projections for vectors of the same dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = lsh_config
        self._norms = np.sqrt((vectors * vectors).sum(1))
        self._threshold = lsh_config.threshold()
        self._directions = lsh_config.directions(vectors.shape[1])
        projected = self._directions @ (vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and concatenate them, so that one searchsorted call
        # covers all windows.
        gap = 2 * (
            np.linalg.norm(self._directions, axis=1).max()
            + lsh_config.window * _MAX_DISTANCE
        )
        self._shifts = gap * np.arange(lsh_config.projections)
        self._values = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))

    def _rows_between(self, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        return [
            self._rows[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the top ``k`` and return ids and cosines of all scored vectors, best first."""
        norm = math.sqrt((query * query).sum())
        centres = self._directions @ query / norm + self._shifts
        low = high = np.searchsorted(self._values, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unscored = self._ids != exclude_id
        ids, scores = self._ids[:0], np.empty(0)
        radius = self._hashing.first_radius
        while True:
            if radius < _MAX_DISTANCE:
                half_width = self._hashing.window * radius
                new_low, new_high = np.searchsorted(
                    self._values, [centres - half_width, centres + half_width]
                )
                new_rows = self._rows_between(new_low, low) + self._rows_between(
                    high, new_high
                )
                collisions += np.bincount(
                    np.concatenate(new_rows), minlength=len(collisions)
                )
                low, high = new_low, new_high
                candidates = np.flatnonzero(unscored & (collisions >= self._threshold))
            else:
                candidates = np.flatnonzero(unscored)
            unscored[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(1) / (
                self._norms[candidates] * norm
            )
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, cosines)
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            kth_distance = (
                math.sqrt(max(0, 2 - 2 * scores[k - 1]))
                if len(ids) >= k
                else _MAX_DISTANCE
            )
            if radius >= min(kth_distance, _MAX_DISTANCE):
                return ids, scores
            radius = min(radius * self._hashing.growth, kth_distance)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "x -> x IS NOT NULL AND abs(x) < double('inf')"
    return (
        df.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter(
            f"id IS NOT NULL AND forall(vector, {is_finite}) AND exists(vector, x -> x != 0)"
        )
        .withColumn("dimension", size("vector"))
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash distinct rows into ``partition_col`` buckets and replicate across ``replica_col``."""
    return (
        df.distinct()
        .withColumn(
            partition_col, expr(f"int(pmod(xxhash64(id, vector), {n_partitions}))")
        )
        .withColumn(replica_col, expr(f"explode(sequence(0, {n_replicas - 1}))"))
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    lsh_config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact cosine similarity in
    double precision, with ties broken by the smaller id. Each task holds about ``shard_rows``
    vectors and ``block_rows`` queries, even when many of them are identical.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros, or contain a
    null or non-finite component. Only vectors of the same dimension are compared. Exact duplicate
    rows are removed; distinct vectors with the same id are all kept, and queries with the same id
    share one ranking. A query with fewer than ``k`` candidates returns all of them, so empty input
    produces no rows.
    """
    if k < 1 or lsh_config.growth <= 1 or lsh_config.first_radius <= 0:
        raise ValueError(
            "k and the first radius must be positive, and the growth above 1."
        )
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = {name: [] for name in schema.names}
        if vector_table.num_rows and query_table.num_rows:
            shard = Shard(
                vector_table["id"].to_numpy(),
                _to_scaled_matrix(vector_table),
                lsh_config,
            )
            for query_id, query in zip(
                query_table["id"].to_pylist(), _to_scaled_matrix(query_table)
            ):
                ids, scores = shard.search(query, k, query_id if exclude_self else None)
                results["query_id"] += [query_id] * min(k, len(ids))
                results["vec_id"] += ids[:k].tolist()
                results["score"] += scores[:k].tolist()
        return pa.table(results, schema)

    group_keys = ["dimension", "shard", "block"]
    shards = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy(*group_keys)
    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(*group_keys)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")

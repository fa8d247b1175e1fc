"""Mitigate skew by spreading hot keys, such as an open session or shared benchmark lap, over tasks.

A key is hot if it has more rows than the session setting ``spark.chicane.rowsPerTask`` (default one
million). Hot keys are detected and salted within the query plan, which is the same at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, expr

from chicane.sources.files import MeasuredRows, materialize_with_metric

ROWS_PER_TASK_CONF = "spark.chicane.rowsPerTask"

# A hot key must also hold at least this fraction of all rows, so at most 100,000 are broadcast.
HOT_SHARE = 1e-5

# Assumes narrow rows, such as ids and times, for a broadcast of tens of megabytes.
MOST_BROADCAST_ROWS = 500_000


def _load(rows: DataFrame, weight: int = 1) -> Column:
    """Return the ``_load`` aggregate: a group's row count divided by the target rows per task."""
    rows_per_task = int(rows.sparkSession.conf.get(ROWS_PER_TASK_CONF, "1000000"))
    return expr(f"count(*) / {max(1, rows_per_task // weight)} AS _load")


def _find_hot_keys(groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, based on ``_load``, with their salt bucket counts as ``_parts``."""
    return broadcast(
        groups_df.selectExpr(
            "sum(_load) AS _all", "collect_list(if(_load > 1, struct(*), NULL)) _big"
        )
        .selectExpr(f"inline(filter(_big, big -> big._load >= {HOT_SHARE} * _all))")
        .selectExpr(*keys, "ceil(_load) AS _parts")
    )


def salt_bucket_count(rows: DataFrame) -> Column:
    """Return the ``_parts`` aggregate: the number of salt buckets a group of ``rows`` needs."""
    return ceil(_load(rows)).alias("_parts")


def assign_salt(spread_by: Sequence[str]) -> Column:
    """Assign each row to one of its key's ``_parts`` salt buckets by hashing ``spread_by``."""
    return expr(f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_parts, 1))")


def explode_salts() -> Column:
    """Replicate each row across all of its key's ``_parts`` salt buckets."""
    return expr("explode(sequence(0L, coalesce(_parts, 1) - 1))")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Salt ``rows``, replicate ``lookup`` across the salt buckets, and join on keys and salt."""
    salted_df = rows.withColumn("_part", assign_salt(spread_by)).drop("_parts")
    replicated_df = lookup.withColumn("_part", explode_salts()).drop("_parts")
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: int = 1,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where ``rows`` may be skewed towards a few keys.

    A hot key's rows are salted by a hash of ``spread_by``, and its ``lookup`` rows are replicated
    to each salt bucket. Other keys are neither split nor replicated. Unlike adaptive query
    execution, this also stops downstream steps from inheriting a partitioning by the unsalted key.

    ``weight`` is the approximate cost of a row relative to an ordinary one, based on its width or
    the number of ``lookup`` rows it matches. If ``rows`` is expensive to compute, pass a cheaper
    table with a similar key distribution as ``counted_in`` to detect hot keys from it instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A skewed join is inner or left, not {how!r}")
    keys = list(keys)
    key_source_df = rows if counted_in is None else counted_in
    hot_keys_df = _find_hot_keys(
        key_source_df.groupBy(*keys).agg(_load(rows, weight)), keys
    )
    join_inputs = (df.join(hot_keys_df, keys, "left") for df in (rows, lookup))
    return _salted_join(*join_inputs, keys, spread_by, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a group in one task.

    A single aggregation computes both the values and the group sizes used to salt hot keys.
    """
    keys = list(keys)
    non_null_df = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    groups_df = non_null_df.groupBy(*keys).agg(*aggregates, _load(rows))
    lookup = groups_df.withColumn("_parts", ceil("_load")).drop("_load")
    with_bucket_count_df = rows.join(_find_hot_keys(groups_df, keys), keys, "left")
    return _salted_join(with_bucket_count_df, lookup, keys, spread_by, "left")


def measure_lookup(lookup: DataFrame, weight: int = 1) -> MeasuredRows:
    """Measure a lookup that is cheap to re-read. Each row counts as ``weight`` narrow rows."""
    return MeasuredRows(lookup, weight * lookup.count())


def lookup_join(
    rows: DataFrame,
    lookup: MeasuredRows,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Join a ``lookup`` of known size, by broadcast if it is small, else with :func:`skew_join`."""
    if lookup.size <= MOST_BROADCAST_ROWS:
        return rows.join(broadcast(lookup.rows), list(keys), how)
    return skew_join(rows, lookup.rows, keys, spread_by, how, weight)


def repeated_join_hint(lookup: MeasuredRows, times: int) -> str:
    """Return the join hint for a lookup that is rebuilt ``times`` times, such as in a loop.

    Every broadcast passes through the driver, so the limit applies to all versions combined. Above
    it, request a sort-merge join, since Spark would otherwise broadcast each small-looking version.
    """
    return "broadcast" if lookup.size * times <= MOST_BROADCAST_ROWS else "merge"


def skew_semi_join(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in ``filter_df``."""
    return lookup_join(
        rows,
        materialize_with_metric(filter_df.select(*keys).distinct()),
        keys,
        spread_by,
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow, derived ``lookup`` and broadcast it if small. Assumes no hot join keys.

    Spark only learns the size of a derived table after it has also shuffled the large side.
    Counting first avoids that shuffle for a small lookup; a large one uses a regular join.
    """
    lookup, row_count = materialize_with_metric(lookup)
    return broadcast(lookup) if row_count <= MOST_BROADCAST_ROWS else lookup


def enable_aqe_skew_join(lookup: DataFrame) -> DataFrame:
    """Let adaptive query execution split hot keys in a join with ``lookup``, at no cost to others.

    AQE only does this if both sides come directly from a shuffle, which would be skipped for a
    lookup that was just grouped by the join key.
    """
    return lookup.hint("rebalance")

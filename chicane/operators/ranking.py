"""Rankings and running aggregates within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from chicane.operators.skew import with_group_aggregates
from chicane.sources.files import written

Order = Sequence[Column | str]

# SQL templates that merge a running aggregate within a range with that of the preceding ranges.
_MERGE_EXPRESSIONS = {"sum": "coalesce({0} + {1}, {0}, {1})", "min": "least({0}, {1})"}


def row_number_in_group(keys: Sequence[str], order_by: Order) -> Column:
    """Return a 1-based row number. For large groups, use :func:`rank_within_groups`."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _running_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(keys: Sequence[str], order_by: Order, value_sql: str) -> Column:
    """Return a running sum. For large groups, use :func:`with_running_totals`."""
    return F.expr(f"sum({value_sql})").over(_running_window(keys, order_by))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles few rows.
    """
    return df.withColumn(rank_col, row_number_in_group(keys, order_by)).filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1, "_first").drop("_first")


def top_n_overall(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``rank``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number_in_group([], order_by))
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    rank_col: str = "rank",
    **running_mins: str,
) -> DataFrame:
    """Rank all rows of each group from 1, without gaps or ties.

    Each extra keyword adds the running minimum of a SQL expression, such as the leader's time.
    """
    aggregates = {
        rank_col: ("sum", "1"),
        **{name: ("min", expr) for name, expr in running_mins.items()},
    }
    return _running_aggregates_by_range(df, keys, order_by, aggregates).withColumn(
        rank_col, F.expr(f"int({rank_col})")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **totals: str
) -> DataFrame:
    """Add a column per keyword with the running sum of its SQL expression within each group."""
    return _running_aggregates_by_range(
        df, keys, order_by, {name: ("sum", expr) for name, expr in totals.items()}
    )


def _running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in those of preceding ranges.

    Only the first group in a range can have rows in preceding ranges, so the broadcast has at most
    one row per shuffle partition. Materializing the ranges fixes the sampled partition boundaries,
    which must be the same in both passes.
    """
    partitioned_df = written(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", struct(*keys))
    window_sql = "PARTITION BY _group ORDER BY _range"
    over_preceding = (
        f"OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(
            *(
                F.expr(f"{func}({expr}) AS {name}")
                for name, (func, expr) in aggregates.items()
            )
        )
        .selectExpr(
            "_group",
            "_range",
            f"count(*) {over_preceding} AS _ranges_ahead",
            *(
                f"{func}({name}) {over_preceding} AS _ahead_{name}"
                for name, (func, _) in aggregates.items()
            ),
        )
        .filter("_ranges_ahead > 0")
    )
    local_window = _running_window(["_range", *keys], order_by)
    local_aggregates = {
        name: F.expr(f"{func}({expr})").over(local_window)
        for name, (func, expr) in aggregates.items()
    }
    merged_exprs = (
        f"{_MERGE_EXPRESSIONS[func].format(name, f'_ahead_{name}')} AS {name}"
        for name, (func, _) in aggregates.items()
    )
    return (
        partitioned_df.withColumns(local_aggregates)
        .join(broadcast(offsets_df), ["_group", "_range"], "left")
        .selectExpr(*df.columns, *merged_exprs)
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each group and add the exact median of ``value_col``, which must not be null.

    Spark's built-in median holds all of a group's distinct values in one task. This instead ranks
    the rows across tasks and averages the middle one or two.
    """
    ranked_df = rank_within_groups(
        df, keys, [value_col, xxhash64(*df.columns)], "_place"
    )
    with_size_df = with_group_aggregates(
        ranked_df, keys, ["_place"], F.expr("count(*) AS _size")
    )
    median_sql = (
        f"avg({value_col}) FILTER (WHERE 2 * _place BETWEEN _size AND _size + 2)"
    )
    return with_size_df.groupBy(*keys).agg(
        *aggregates, F.expr(median_sql).alias(median_col)
    )

"""Flag the dimension or fact rows to reject so that the remaining rows pass the declared checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from chicane.operators import checks
from chicane.operators.frames import union_all
from chicane.operators.quality import Tables, check_champions, outside
from chicane.operators.sieve import (
    build_bitmap,
    hash_columns,
    find_duplicate_hashes,
    probe_bitmap,
)
from chicane.operators.skew import lookup_join
from chicane.sources.files import MeasuredRows, materialize_with_metric, written


def _with_null_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", lit(None).cast("string"))


def _flag_rows(df: DataFrame, reason: str, condition: str) -> DataFrame:
    return df.withColumn(
        "reason", expr(f"coalesce(reason, IF({condition}, '{reason}', NULL))")
    )


def _mark_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Flag duplicate keys, pre-aggregating identical rows so the window sees only distinct rows."""
    return _flag_rows(
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
        .withColumn(
            "_rivals", expr(f"count_if(reason IS NULL) OVER (PARTITION BY {key})")
        )
        .withColumn("_copy", expr("explode(sequence(1L, _copies))")),
        "unique",
        "_rivals > 1 OR _copy > 1",
    )


def _find_orphan_keys(
    df: DataFrame, parent_tables: Tables
) -> tuple[DataFrame, dict[str, int]]:
    """Return foreign key values missing from ``parent_tables``, and nonzero counts by column.

    All columns share one scan. Deduplicating their values already requires a shuffle, so the
    parent keys are unioned into it to avoid a join.
    """
    foreign_keys_df = df.unpivot(
        [], list(parent_tables), "column_name", "key_value"
    ).dropna()
    parent_key_dfs = (
        parent_df.selectExpr(
            f"'{column}' AS column_name", f"{column} AS key_value", "true AS listed"
        )
        for column, parent_df in parent_tables.items()
    )
    grouped = union_all([foreign_keys_df, *parent_key_dfs]).groupBy(
        *foreign_keys_df.columns
    )
    unmatched_df = (
        grouped.agg(expr("count(listed) AS listings"))
        .filter("listings = 0")
        .drop("listings")
    )
    observation = Observation()
    count_exprs = (
        expr(f"count_if(column_name = '{column}') AS {column}")
        for column in parent_tables
    )
    orphan_keys_df = written(unmatched_df.observe(observation, *count_exprs))
    return orphan_keys_df, {
        column: count for column, count in observation.get.items() if count
    }


def _split_valid_and_suspect(
    df: DataFrame, bitmaps: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (unflagged, with no match in any column's bitmap) and suspect rows."""
    flag_columns = {column: f"_doubt_{column}" for column in bitmaps}
    probed_df = df
    for column, bitmap in bitmaps.items():
        probed_df = probe_bitmap(probed_df, [column], bitmap, flag_columns[column])
    is_suspect = expr(" OR ".join(["reason IS NOT NULL", *flag_columns.values()]))
    valid_df, suspect_df = (
        probed_df.filter(condition).select(*df.columns)
        for condition in (~is_suspect, is_suspect)
    )
    return _with_null_reason(valid_df), suspect_df


def _flag_key_violations(df: DataFrame, key: str, parent_tables: Tables) -> DataFrame:
    """Flag orphans, then duplicate keys. Each step is skipped if the key columns rule it out."""
    orphan_keys_df, orphan_counts = (
        _find_orphan_keys(df, parent_tables) if parent_tables else (None, {})
    )
    duplicate_bitmap = materialize_with_metric(
        build_bitmap(find_duplicate_hashes(df, [key]))
    )
    bitmaps = {key: duplicate_bitmap.rows} if duplicate_bitmap.size else {}
    if orphan_counts:
        bitmaps |= dict.fromkeys(
            orphan_counts,
            written(build_bitmap(hash_columns(orphan_keys_df, ["key_value"]))),
        )
    if not bitmaps:
        return df
    valid_df, suspect_df = _split_valid_and_suspect(df, bitmaps)
    for column, count in orphan_counts.items():
        column_orphans = MeasuredRows(
            orphan_keys_df.filter(f"column_name = '{column}'"), count
        )
        orphan_lookup = column_orphans.select(
            f"key_value AS {column}", "true AS _orphan"
        )
        suspect_df = lookup_join(suspect_df, orphan_lookup, [column], [key], "left")
        suspect_df = _flag_rows(suspect_df, checks.Relationship.kind, "_orphan").drop(
            "_orphan"
        )
    suspect_df = written(suspect_df)
    if not duplicate_bitmap.size:
        return union_all([valid_df, suspect_df])
    remaining_df = _mark_repeated_keys(suspect_df.filter("reason IS NULL"), key).select(
        *df.columns
    )
    return union_all(
        [valid_df, suspect_df.filter("reason IS NOT NULL"), written(remaining_df)]
    )


def validate_rows(name: str, df: DataFrame, valid_tables: Tables) -> DataFrame:
    """Add a ``reason`` column with each row's first rejection reason, or null if it is valid.

    Reasons, in order: a missing required value (``not_null``), an invalid value with error severity
    (``values``), a foreign key missing from its dimension in ``valid_tables`` (``relationships``),
    a duplicate primary key (``unique``; one copy of identical rows is kept), and a season whose
    remaining rows have no valid champion (``champions``).

    Key violations are detected from the key columns alone, and only suspect rows are shuffled.
    This reads ``df`` several times, so it should be materialized to files.
    """
    output_columns = [*df.columns, "reason"]
    key = checks.PRIMARY_KEYS[name]
    error_checks = [
        c for c in checks.DATA_CHECKS if c.table == name and c.severity == "error"
    ]
    df = _with_null_reason(df)
    for check in error_checks:
        if isinstance(check, checks.NotNull):
            df = _flag_rows(df, check.kind, f"{check.column} IS NULL")
    for check in error_checks:
        if isinstance(check, checks.Between | checks.OneOf):
            df = _flag_rows(df, check.kind, outside(check))
    parent_tables = {
        c.column: valid_tables[c.parent]
        for c in error_checks
        if isinstance(c, checks.Relationship)
    }
    df = _flag_key_violations(df, key, parent_tables)
    if champion_rules := [
        check for check in error_checks if isinstance(check, checks.ChampionRule)
    ]:
        violations_df = check_champions(
            {name: df.filter("reason IS NULL")}, champion_rules
        )
        invalid_seasons = materialize_with_metric(
            violations_df.selectExpr("season_year", "true AS _broken").distinct()
        )
        df = lookup_join(df, invalid_seasons, ["season_year"], [key], "left")
        df = _flag_rows(df, "champions", "_broken")
    return df.select(*output_columns)

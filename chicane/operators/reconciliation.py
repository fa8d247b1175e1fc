"""Find discrepancies between two datasets covering the same races."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.operators.staging import RESULT_KEY

POINTS_TOLERANCE = 0.001


def result_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of staged results."""
    value_columns_sql = ", ".join(
        column for column in new_df.columns if column not in RESULT_KEY
    )
    before_df = old_df.selectExpr(*RESULT_KEY, f"struct({value_columns_sql}) AS old")
    after_df = new_df.selectExpr(*RESULT_KEY, f"struct({value_columns_sql}) AS new")
    return (
        before_df.join(after_df, RESULT_KEY, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *RESULT_KEY,
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS change_type""",
            "old.finish_position AS old_position",
            "new.finish_position AS new_position",
            "old.points AS old_points",
            "new.points AS new_points",
        )
    )


def standings_reconciliation(results: DataFrame, standings: DataFrame) -> DataFrame:
    """Return driver seasons whose published points or wins differ from the race result totals.

    Some differences are legitimate because of bonuses and penalties, so neither side is corrected.
    """
    join_keys = ["season_year", "driver_id"]
    race_totals_df = results.groupBy(*join_keys).agg(
        expr("coalesce(sum(points), 0) AS race_points"),
        expr("count_if(finish_position = 1) AS race_wins"),
    )
    published_df = (
        standings.filter("driver_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            expr("max(coalesce(points, 0)) AS published_points"),
            expr("max(coalesce(wins, 0)) AS published_wins"),
        )
    )
    finding_sql = f"""CASE
        WHEN published_wins IS NULL THEN 'no_standing'
        WHEN race_wins IS NULL THEN 'no_results'
        WHEN race_wins <> published_wins THEN 'wins_differ'
        WHEN abs(race_points - published_points) > {POINTS_TOLERANCE} THEN 'points_differ' END"""
    return (
        race_totals_df.join(published_df, join_keys, "full")
        .selectExpr(
            *join_keys,
            f"{finding_sql} AS finding",
            "race_points",
            "published_points",
            "race_wins",
            "published_wins",
        )
        .filter("finding IS NOT NULL")
    )

"""Report queries that cover every session in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.plans.reports import (
    TimingTables,
    race_report,
    session_report,
    teammate_report,
    weekend_report,
)
from chicane.sources.store import TableStore


def race_weekend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the race report and return each race's podium, head-to-head and table row counts."""
    return race_report(
        TimingTables.of_folder(spark, data_dir), TableStore.scratch(spark, "races")
    )


def weekend_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekend report and return each weekend's podium, poles and biggest mover."""
    return weekend_report(
        TimingTables.of_folder(spark, data_dir), TableStore.scratch(spark, "weekends")
    )


def advanced_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session report and return each session's pace, tyre and track dominance leaders."""
    return session_report(
        TimingTables.of_folder(spark, data_dir), TableStore.scratch(spark, "sessions")
    )


def teammate_corner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the teammate report and return each pair's time gap in slow and fast corners."""
    return teammate_report(
        TimingTables.of_folder(spark, data_dir), TableStore.scratch(spark, "teams")
    )

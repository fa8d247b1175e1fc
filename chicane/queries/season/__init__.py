"""Championship queries computed from session results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import season
from chicane.plans import seasons
from chicane.sources import season_files
from chicane.sources.files import create_scratch_folder
from chicane.sources.store import TableStore
from chicane.sources.tables import read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "race_sessions", "session_results")


def _build_race_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions_df, results_df = _read_inputs(spark, data_dir)
    return season.season_dataset(season.championship_sessions(sessions_df), results_df)


def season_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each year's race and sprint datasets and read back the Parquet output."""
    folder = create_scratch_folder(spark, "seasons")
    seasons.build_season_datasets(
        *_read_inputs(spark, data_dir), folder, session_types=["R", "S"]
    )
    return season_files.read_datasets(spark, folder, "parquet")


def skipped_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return championship races and sprints that have no results yet."""
    sessions_df, results_df = _read_inputs(spark, data_dir)
    return season.skipped_rounds(
        season.championship_sessions(sessions_df, ["R", "S"]), results_df
    )


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datasets and season tables, and return each year's championship leaders."""
    return seasons.season_report(
        TableStore.scratch(spark, "seasons"), _read_inputs(spark, data_dir)
    )


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings for each year."""
    return season.driver_standings(_build_race_dataset(spark, data_dir))


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructor standings for each year."""
    return season.constructor_standings(_build_race_dataset(spark, data_dir))


def cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points after each race."""
    return season.cumulative_points(_build_race_dataset(spark, data_dir))


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points progression of each year's top eight drivers."""
    return season.championship_progression(_build_race_dataset(spark, data_dir))


def teammate_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each two-driver team."""
    return season.teammate_battles(_build_race_dataset(spark, data_dir))


def export_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's cumulative points pivoted by driver and list the tables' contents."""
    return seasons.export_points_tables(
        _build_race_dataset(spark, data_dir), TableStore.scratch(spark, "wide")
    )

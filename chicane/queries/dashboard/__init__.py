"""Queries for measures and dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import dashboard, measures
from chicane.operators.staging import dedupe_results
from chicane.plans.models import Warehouse
from chicane.sources.tables import read_table


def measures_by_driver_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven measures for each driver and season."""
    tables = Warehouse.of_folder(spark, data_dir)
    return dashboard.measures_by_driver_season(
        tables["stg_results"],
        tables["stg_qualifying"],
        tables["stg_pit_stops"],
        tables["stg_driver_standings"],
    )


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures from four fact tables by era and host country, excluding non-starters."""
    return measures.slice_measures(
        Warehouse.of_folder(spark, data_dir),
        measures=[
            "race_entries",
            "wins",
            "dnfs",
            "points",
            "finish_rate",
            "avg_pit_stop_s",
            "pole_time_s",
            "championships",
        ],
        by=["dim_season.era", "dim_race.country"],
        filters={"dim_status": "status_group IS DISTINCT FROM 'Did Not Start'"},
    )


def leaderboard_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by wins within each era."""
    return dashboard.leaderboard_by_era(Warehouse.of_folder(spark, data_dir))


def constructor_wins_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's win count and win share per season."""
    results = read_table(spark, data_dir, "raw_results")
    return dashboard.constructor_wins_by_season(
        dedupe_results(results, ["constructor_id", "finish_position"])
    )


def circuit_race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's location and race count."""
    tables = Warehouse.of_folder(spark, data_dir)
    return dashboard.circuit_race_counts(tables["dim_circuit"], tables["dim_race"])


def season_results_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's finishing position in each race, for every season."""
    results = read_table(spark, data_dir, "raw_results")
    return dashboard.season_results_matrix(
        dedupe_results(results, ["finish_position", "points"])
    )


def outcomes_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race entry outcomes by decade and status group, with subtotals."""
    tables = Warehouse.of_folder(spark, data_dir)
    return dashboard.outcomes_by_decade(
        tables["fct_race_results"], tables["dim_status"]
    )


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct race, driver and constructor counts per season, per decade and overall."""
    return dashboard.approx_season_counts(read_table(spark, data_dir, "raw_results"))

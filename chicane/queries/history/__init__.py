"""Analytical queries over the full history of race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import pit_strategy, podium, reconciliation, teammates
from chicane.operators.facts import add_qualifying_seconds
from chicane.operators.staging import dedupe_results
from chicane.plans.models import Warehouse
from chicane.sources.tables import read_table


def _read_deduped_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return dedupe_results(read_table(spark, data_dir, "raw_results"), columns)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the published driver standings and the race results."""
    standings = Warehouse.of_folder(spark, data_dir)["stg_driver_standings"]
    results = _read_deduped_results(spark, data_dir, "finish_position", "points")
    return reconciliation.standings_reconciliation(results, standings)


def pit_strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize race outcomes by circuit and number of pit stops."""
    tables = Warehouse.of_folder(spark, data_dir)
    return pit_strategy.pit_strategy_outcomes(
        tables["fct_race_results"], tables["fct_pit_stops"], tables["dim_circuit"]
    )


def teammate_qualifying_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head qualifying record for every pair of teammates."""
    qualifying = add_qualifying_seconds(
        Warehouse.of_folder(spark, data_dir)["stg_qualifying"]
    )
    return teammates.teammate_qualifying_history(qualifying)


def teammate_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers on a common scale based on their results against teammates."""
    results = _read_deduped_results(
        spark, data_dir, "constructor_id", "finish_position"
    )
    return teammates.teammate_strength_ratings(results)


def teammate_links_to_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shortest distance to a champion in the teammate graph."""
    standings = Warehouse.of_folder(spark, data_dir)["stg_driver_standings"]
    results = _read_deduped_results(spark, data_dir, "constructor_id")
    return teammates.teammate_links_to_champion(results, standings)


def podium_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entry's podium probability from 2010 onward, training on earlier seasons."""
    results = _read_deduped_results(
        spark, data_dir, "constructor_id", "grid_position", "finish_position"
    )
    return podium.podium_probability(results)

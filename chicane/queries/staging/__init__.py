"""Staging queries: raw records renamed, cast and given surrogate keys for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import facts, staging
from chicane.operators.ingest import LINEAGE_COLUMNS
from chicane.plans.models import Warehouse
from chicane.sources.tables import read_table


def dedupe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per driver and race, dropping shared drives and duplicates."""
    return staging.dedupe_results(read_table(spark, data_dir, "raw_results"))


def stg_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all season records with surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_seasons"].drop(*LINEAGE_COLUMNS)


def stg_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all circuit records with surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_circuits"].drop(*LINEAGE_COLUMNS)


def stg_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all driver records with a surrogate key, full name and parsed date of birth."""
    return Warehouse.of_folder(spark, data_dir)["stg_drivers"].drop(*LINEAGE_COLUMNS)


def stg_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constructor records with surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_constructors"].drop(
        *LINEAGE_COLUMNS
    )


def stg_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all finishing status records with surrogate keys derived from the status text."""
    return Warehouse.of_folder(spark, data_dir)["stg_status"].drop(*LINEAGE_COLUMNS)


def stg_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all race records with their race, season and circuit keys and start times."""
    return Warehouse.of_folder(spark, data_dir)["stg_races"].drop(*LINEAGE_COLUMNS)


def stg_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per driver and race, with natural and surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_results"]


def stg_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying results with natural and surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_qualifying"]


def stg_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit stops with natural and surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_pit_stops"]


def stg_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published driver standings with natural and surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_driver_standings"]


def stg_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published constructor standings with natural and surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["stg_constructor_standings"]


def results_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized results with circuit, date and outcome flags."""
    warehouse = Warehouse.of_folder(spark, data_dir)
    return facts.results_enriched(warehouse["stg_results"], warehouse["dim_race"])

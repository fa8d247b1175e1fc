"""Queries for the star schema, its marts and their exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import marts
from chicane.plans import publish, quarantine
from chicane.plans.models import MARTS, Warehouse
from chicane.plans.raw_layer import Seasons
from chicane.plans.warehouse import materialize_tables, store_tables
from chicane.sources.store import TableStore
from chicane.sources.tables import read_tables


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each driver."""
    return Warehouse.of_folder(spark, data_dir)["dim_driver"]


def dim_constructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each constructor."""
    return Warehouse.of_folder(spark, data_dir)["dim_constructor"]


def dim_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per circuit, with its coordinates."""
    return Warehouse.of_folder(spark, data_dir)["dim_circuit"]


def dim_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per race on the calendar, with its circuit's name and location."""
    return Warehouse.of_folder(spark, data_dir)["dim_race"]


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per season, with its decade and era."""
    return Warehouse.of_folder(spark, data_dir)["dim_season"]


def dim_status(
    spark: SparkSession, data_dir: str, groups_csv: str | None = None
) -> DataFrame:
    """Return one row per finishing status, with its group from ``groups_csv`` or ``data_dir``."""
    return Warehouse.of_folder(spark, data_dir, groups_csv)["dim_status"]


def fct_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main fact table: one row per driver and race, with keys and outcome flags."""
    return Warehouse.of_folder(spark, data_dir)["fct_race_results"]


def fct_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying results with surrogate keys and lap times in seconds."""
    return Warehouse.of_folder(spark, data_dir)["fct_qualifying"]


def fct_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit stops with surrogate keys."""
    return Warehouse.of_folder(spark, data_dir)["fct_pit_stops"]


def fct_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published driver standings with surrogate keys and a champion flag."""
    return Warehouse.of_folder(spark, data_dir)["fct_driver_standings"]


def fct_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published constructor standings with surrogate keys and a champion flag."""
    return Warehouse.of_folder(spark, data_dir)["fct_constructor_standings"]


def mart_driver_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of career statistics per driver."""
    return Warehouse.of_folder(spark, data_dir)["mart_driver_career"]


def mart_constructor_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of all-time statistics per constructor."""
    return Warehouse.of_folder(spark, data_dir)["mart_constructor_career"]


def mart_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's champions and its race, driver and constructor counts."""
    return Warehouse.of_folder(spark, data_dir)["mart_season_summary"]


def recent_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champions of the last twenty seasons."""
    return marts.recent_champions(mart_season_summary(spark, data_dir))


def top_drivers_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top drivers by wins, computed from the raw tables without persisting anything."""
    return marts.top_drivers_by_wins(mart_driver_career(spark, data_dir)).drop("board")


def _build_exports(
    spark: SparkSession, data_dir: str, mart_names: Sequence[str]
) -> TableStore:
    export_store = TableStore.scratch(spark, "exports")
    with TableStore.scratch_catalog(spark, "star") as warehouse_store:
        store_tables(Warehouse.of_folder(spark, data_dir), warehouse_store, mart_names)
        publish.export_marts(warehouse_store, export_store, mart_names)
    return export_store


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts to the catalog, export them as Parquet and list the exports' contents."""
    return publish.list_export_contents(_build_exports(spark, data_dir, list(MARTS)))


def all_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the career marts and build the three all-time leaderboards from the exports."""
    career_marts = ["mart_driver_career", "mart_constructor_career"]
    return publish.all_time_leaders(_build_exports(spark, data_dir, career_marts))


def full_rebuild_and_export(
    spark: SparkSession, data_dir: str, seasons: str = "1950:2026"
) -> DataFrame:
    """Rebuild and export from the API pages, even if checks fail; return the season summary."""
    landings_df, status_groups_df = read_tables(
        spark, data_dir, "api_pages", "status_groups"
    )
    with publish.Stores.scratch(spark) as stores:
        publish.full_rebuild(
            landings_df,
            status_groups_df,
            stores,
            Seasons.parse(seasons),
            keep_going=True,
        )
    return stores.exports.read("mart_season_summary")


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export marts built from the rows that pass the checks and return the quarantined keys."""
    warehouse = Warehouse.of_folder(spark, data_dir)
    materialize_tables(spark, warehouse, staged=())
    clean_store, quarantine_store, export_store = (
        TableStore.scratch(spark, name) for name in ("clean", "aside", "exports")
    )
    quarantine.quarantine_and_publish(
        warehouse, clean_store, quarantine_store, export_store
    )
    return quarantine.quarantined_keys(quarantine_store)

"""Ingestion queries over the raw API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import ingest
from chicane.plans import raw_layer
from chicane.plans.raw_layer import Seasons
from chicane.sources.store import TableStore
from chicane.sources.tables import read_table


def _read_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_landings(read_table(spark, data_dir, "api_pages"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing's feed and item count, and whether it is the latest and is readable."""
    landings_df = read_table(spark, data_dir, "api_pages")
    return raw_layer.scan_pages(landings_df, TableStore.scratch(spark, "scan"))


def backfill_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that still need to be fetched to resume an interrupted backfill."""
    return ingest.missing_pages(read_table(spark, data_dir, "api_pages"))


def backfill_raw_tables(
    spark: SparkSession, data_dir: str, seasons: str = "2021:2026"
) -> DataFrame:
    """Backfill a range of seasons into an empty raw layer and return row counts per table."""
    with TableStore.scratch_catalog(spark, "raw") as store:
        raw_layer.backfill(
            read_table(spark, data_dir, "api_pages"), store, Seasons.parse(seasons)
        )
    return raw_layer.table_sizes(TableStore(spark, store.root))


def ingest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all season records from the latest pages, each with its source page."""
    return ingest.ingest_seasons(_read_latest_pages(spark, data_dir)).drop("fetched_at")


def ingest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all circuit records from the latest pages, each with its source page."""
    return ingest.ingest_circuits(_read_latest_pages(spark, data_dir)).drop(
        "fetched_at"
    )


def ingest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all driver records from the latest pages, each with its source page."""
    return ingest.ingest_drivers(_read_latest_pages(spark, data_dir)).drop("fetched_at")


def ingest_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constructor records from the latest pages, each with its source page."""
    return ingest.ingest_constructors(_read_latest_pages(spark, data_dir)).drop(
        "fetched_at"
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all finishing status records from the latest pages, each with its source page."""
    return ingest.ingest_status(_read_latest_pages(spark, data_dir)).drop("fetched_at")


def ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all race records from the latest pages, each with its source page."""
    return ingest.ingest_races(_read_latest_pages(spark, data_dir)).drop("fetched_at")


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, typed race results from the latest pages."""
    return ingest.ingest_results(_read_latest_pages(spark, data_dir))


def ingest_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, typed qualifying results from the latest pages."""
    return ingest.ingest_qualifying(_read_latest_pages(spark, data_dir))


def ingest_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit stops from the latest pages, limited to races on the calendar."""
    pages_df = _read_latest_pages(spark, data_dir)
    return ingest.ingest_pit_stops(pages_df, ingest.ingest_races(pages_df))


def ingest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published driver and constructor standings from the latest pages."""
    return ingest.ingest_standings(_read_latest_pages(spark, data_dir))

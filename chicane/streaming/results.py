"""Incrementally update the raw results from API pages, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from chicane.functions.parsing import parse_integer
from chicane.operators.ingest import latest_landings, result_columns
from chicane.plans.parallel import run_parallel
from chicane.sources.pages import FEEDS, is_readable
from chicane.sources.schemas import INPUT_SCHEMAS
from chicane.streaming.live_table import LiveTable, start_sink

_RESULTS_FEED = FEEDS["results"]


def _results_table(folder: str) -> LiveTable:
    metadata_ddl = "file_name STRING, entry INT, fetch_id BIGINT, fetched_at TIMESTAMP"
    schema = f"{metadata_ddl}, {INPUT_SCHEMAS['raw_results']}"
    return LiveTable(
        f"{folder}/results", schema, ["file_name"], ["fetched_at", "fetch_id"]
    )


def _quarantine_table(folder: str) -> LiveTable:
    return LiveTable(
        f"{folder}/unreadable_pages", INPUT_SCHEMAS["api_pages"], ["fetch_id"]
    )


def _flatten_result_pages(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per result. A page with none gets a tombstone (null ``entry``)."""
    races = when(col("readable"), _RESULTS_FEED.items())
    results_expr = """flatten(array_compact(transform(races, race ->
        transform(race.Results, entry -> struct(race.season, race.round, entry)))))"""
    metadata_columns = ["file_name", "fetch_id", "fetched_at"]
    return (
        pages.select(*metadata_columns, races.alias("races"))
        .selectExpr(
            *metadata_columns, f"posexplode_outer({results_expr}) AS (place, result)"
        )
        .selectExpr(*metadata_columns, "place", "result.*")
        .select(
            *metadata_columns,
            parse_integer("season").alias("season"),
            parse_integer("round").alias("round"),
            *result_columns(),
            expr("place + 1 AS entry"),
        )
    )


def stream_results(
    landings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch of landed pages by file name, and quarantine the unreadable ones.

    Rows are versioned by fetch time and fetch ID, and reads return the latest version. An older
    page that arrives late therefore has no effect, and the query needs no state or watermark.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unreadable_df = batch_df.filter("NOT readable").drop("readable")
        run_parallel(
            batch_df.sparkSession,
            lambda: _quarantine_table(folder).upsert(unreadable_df, batch_id),
            lambda: _results_table(folder).upsert(
                _flatten_result_pages(latest_landings(batch_df)), batch_id
            ),
        )

    pages = landings.filter(_RESULTS_FEED.owns_file()).withColumn(
        "readable", is_readable()
    )
    return start_sink(pages, folder, write_batch, interval=interval)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results from each file's latest page, numbered by ``entry`` in source order."""
    return _results_table(folder).read(spark).filter("entry IS NOT NULL")


def read_unreadable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all quarantined results pages, including their raw bodies."""
    return _quarantine_table(folder).read(spark)

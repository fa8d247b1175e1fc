"""Summarise speed and pedal use per lap, from separate streams of laps and car samples.

A sample may arrive before its lap or long after it, and may be duplicated. No watermark can bound
that delay, and a stream-stream join would keep all telemetry in state indefinitely. Instead, both
streams are archived as Parquet, clustered by session, time slot and driver. Each micro-batch
recomputes only the affected laps and reads only the matching part of the archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chicane.operators.frames import union_all
from chicane.operators.laps import CAR_KEY, LAP_KEY
from chicane.operators.telemetry import (
    CAR_SLOT_KEY,
    LAP_INTERVAL_COLUMNS,
    explode_laps_by_slot,
    with_time_slot,
    collect_lap_samples,
    filter_timed_laps,
    clean_samples,
)
from chicane.plans.parallel import run_parallel
from chicane.sources.files import written
from chicane.streaming.live_table import LiveTable, start_sink

_CAR_SCHEMA = "session_id BIGINT, driver STRING"
_SAMPLE_COLUMNS = [*CAR_KEY, "session_time_ms", "speed", "throttle", "brake"]
_CLUSTER_COLUMNS = ["session_id", "time_slot", "driver"]
_FULL_THROTTLE_SQL = "throttle >= 100 AND throttle < double('inf')"


def _archive_table(folder: str, key_column: str, columns_ddl: str) -> LiveTable:
    schema = f"{_CAR_SCHEMA}, time_slot BIGINT, {columns_ddl}"
    return LiveTable(
        folder, schema, [*CAR_SLOT_KEY, key_column], clustered_by=_CLUSTER_COLUMNS
    )


def _lap_archive_table(folder: str) -> LiveTable:
    columns_ddl = "lap_number INT, lap_start_ms BIGINT, lap_time_ms BIGINT"
    return _archive_table(f"{folder}/laps", "lap_number", columns_ddl)


def _sample_archive_table(folder: str) -> LiveTable:
    columns_ddl = "session_time_ms BIGINT, speed DOUBLE, throttle DOUBLE, brake BOOLEAN"
    return _archive_table(f"{folder}/samples", "session_time_ms", columns_ddl)


def _summary_table(folder: str) -> LiveTable:
    schema = f"""{_CAR_SCHEMA}, lap_number INT, samples BIGINT, min_speed DOUBLE, top_speed DOUBLE,
        mean_speed DOUBLE, braking_samples BIGINT, full_throttle_samples BIGINT"""
    return LiveTable(f"{folder}/summaries", schema, LAP_KEY)


def lap_summaries(laps: DataFrame, car_samples: DataFrame) -> DataFrame:
    """Aggregate speed and pedal use for each lap that has samples."""
    return (
        collect_lap_samples(
            laps.select(*LAP_INTERVAL_COLUMNS), car_samples, ["throttle", "brake"]
        )
        .selectExpr(*LAP_INTERVAL_COLUMNS, "inline(samples)")
        .groupBy(*LAP_INTERVAL_COLUMNS)
        .agg(
            expr("count(*) AS samples"),
            expr("min(speed) AS min_speed"),
            expr("max(speed) AS top_speed"),
            expr("avg(speed) AS mean_speed"),
            expr("count_if(brake) AS braking_samples"),
            expr(f"count_if({_FULL_THROTTLE_SQL}) AS full_throttle_samples"),
        )
        .drop("lap_start_ms", "lap_time_ms")
    )


def stream_lap_summaries(
    laps: DataFrame, car_samples: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a summary of each lap. One query reads both streams, so they share a checkpoint."""
    lap_archive = _lap_archive_table(folder)
    sample_archive = _sample_archive_table(folder)
    summary_table = _summary_table(folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_laps = batch_df.filter("lap_number IS NOT NULL").select(
            *LAP_INTERVAL_COLUMNS
        )
        new_samples = with_time_slot(
            batch_df.filter("lap_number IS NULL").select(*_SAMPLE_COLUMNS)
        )
        affected_slots, *_ = run_parallel(
            spark,
            lambda: written(new_samples.select(*CAR_SLOT_KEY).distinct()),
            lambda: lap_archive.upsert(explode_laps_by_slot(new_laps), batch_id),
            lambda: sample_archive.upsert(new_samples, batch_id),
        )
        archived_laps = lap_archive.versions(spark, batch_id - 1, near=affected_slots)
        stale_laps = archived_laps.join(
            affected_slots, CAR_SLOT_KEY, "left_semi"
        ).select(*LAP_INTERVAL_COLUMNS)
        affected_laps = written(new_laps.unionByName(stale_laps).distinct())
        samples = sample_archive.versions(
            spark, batch_id, near=explode_laps_by_slot(affected_laps)
        ).select(*_SAMPLE_COLUMNS)
        summary_table.upsert(lap_summaries(affected_laps, samples), batch_id)

    combined_stream = union_all(
        [
            filter_timed_laps(laps).select(*LAP_INTERVAL_COLUMNS),
            clean_samples(car_samples).select(*_SAMPLE_COLUMNS),
        ]
    )
    return start_sink(combined_stream, folder, write_batch, interval=interval)


def read_lap_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return _summary_table(folder).read(spark)

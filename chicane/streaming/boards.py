"""Streaming leaderboards: driver standings from results, and session timing boards from laps.

The state store holds one running aggregate per leaderboard row. State is never evicted, because
late data must count regardless of its delay. After each micro-batch the affected leaderboards are
re-ranked, and only the rows that changed are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from chicane.functions.numbers import stable_sum
from chicane.operators.classification import SESSION_KEY
from chicane.operators.frames import union_all
from chicane.operators.laps import CAR_KEY
from chicane.operators.ranking import (
    first_per_group,
    row_number_in_group,
    rank_within_groups,
)
from chicane.operators.season import championship_sessions, season_dataset
from chicane.operators.skew import lookup_join
from chicane.sources.files import MeasuredRows, materialize_with_metric
from chicane.streaming.live_table import LiveTable, start_sink


def _standings_table(folder: str) -> LiveTable:
    schema = """year INT, driver STRING, team STRING, races BIGINT, wins BIGINT, points DOUBLE,
        last_round BIGINT, rank INT"""
    key = ["year", "driver", "team"]
    return LiveTable(f"{folder}/standings", schema, key, clustered_by=["year"])


def _timing_table(folder: str) -> LiveTable:
    schema = """session_id BIGINT, driver STRING, laps_seen BIGINT, last_lap INT,
        last_compound STRING, best_lap INT, best_lap_ms BIGINT, gap_ms BIGINT, rank INT"""
    return LiveTable(f"{folder}/board", schema, CAR_KEY, clustered_by=SESSION_KEY)


def _start_ranking_sink(
    totals: DataFrame,
    table: LiveTable,
    rank_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Merge updated totals into their leaderboards, re-rank them and upsert the changed rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, n_updates = materialize_with_metric(batch_df)
        stored_df = table.read(batch_df.sparkSession, batch_id - 1, near=updates_df)
        ranking_struct = f"struct({', '.join(c for c in stored_df.columns if c not in totals.columns)})"
        affected_keys = updates_df.select(*table.clustered_by).distinct()
        previous_df = lookup_join(
            stored_df,
            MeasuredRows(affected_keys, n_updates),
            table.clustered_by,
            table.key,
        )
        combined_df = union_all(
            [
                updates_df,
                previous_df.selectExpr(*totals.columns, f"{ranking_struct} AS before"),
            ]
        )
        ranked_df = rank_fn(
            first_per_group(combined_df, table.key, [isnotnull("before")])
        )
        table.upsert(
            ranked_df.filter(f"NOT before <=> {ranking_struct}").drop("before"),
            batch_id,
        )

    return start_sink(totals, folder, write_batch, "update", interval)


def _rank_standings(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "rank", row_number_in_group(["year"], [desc("points"), "driver", "team"])
    )


def stream_driver_standings(
    session_results: DataFrame,
    sessions: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each year's driver standings from a results stream and a static sessions table."""
    totals = (
        season_dataset(championship_sessions(sessions), session_results)
        .filter("team IS NOT NULL")
        .groupBy("year", "driver", "team")
        .agg(
            expr("count(*) AS races"),
            expr("count_if(position = 1) AS wins"),
            stable_sum("points").alias("points"),
            expr("max(round) AS last_round"),
        )
    )
    return _start_ranking_sink(
        totals, _standings_table(folder), _rank_standings, folder, interval
    )


def read_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _standings_table(folder).read(spark)


def _rank_best_laps(cars: DataFrame) -> DataFrame:
    order_by = [asc_nulls_last("best_lap_ms"), "driver"]
    return rank_within_groups(
        cars, SESSION_KEY, order_by, front_ms="best_lap_ms"
    ).selectExpr(
        *cars.columns,
        "best_lap_ms - front_ms AS gap_ms",
        "IF(best_lap_ms IS NULL, NULL, rank) AS rank",
    )


def stream_best_laps(
    laps: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each session's timing board: lap count, current tyre, best lap and gap to leader.

    Duplicate laps do not affect these aggregates, so there is no deduplication step. The only
    per-lap state is each car's set of lap numbers.
    """
    best_lap_expr = (
        "min(IF(lap_time_ms IS NULL, NULL, struct(lap_time_ms, lap_number)))"
    )
    cars = laps.groupBy(*CAR_KEY).agg(
        expr("bigint(size(collect_set(lap_number))) AS laps_seen"),
        expr("max(lap_number) AS last_lap"),
        expr("max_by(compound, lap_number) AS last_compound"),
        expr(f"{best_lap_expr}.lap_number AS best_lap"),
        expr(f"{best_lap_expr}.lap_time_ms AS best_lap_ms"),
    )
    return _start_ranking_sink(
        cars, _timing_table(folder), _rank_best_laps, folder, interval
    )


def read_best_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _timing_table(folder).read(spark)

"""Qualifying pace: gaps to pole over the lap and to the best time in each sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.parsing import parse_decimal
from chicane.functions.racing import gap_label, format_lap_time
from chicane.operators.classification import join_sessions, filter_sessions_by_type
from chicane.operators.laps import (
    CAR_KEY,
    top_n_laps,
    personal_best_laps,
    rank_by_lap_time,
)

QUALIFYING_TYPES = ("Q", "SQ")


def _qualifying_laps(
    sessions: DataFrame, session_results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return the best lap of each driver who has a result in a qualifying session."""
    qualifying_sessions = filter_sessions_by_type(sessions, *QUALIFYING_TYPES)
    entrants = session_results.select(
        *CAR_KEY, "full_name", "team", parse_decimal("position").alias("grid_position")
    )
    return personal_best_laps(join_sessions(laps, qualifying_sessions)).join(
        entrants, CAR_KEY
    )


def qualifying_gaps(
    sessions: DataFrame, session_results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return each qualifier's best time and gap to pole, ranked by time, not official position."""
    entrant_columns = ["full_name", "team", "grid_position"]
    best_laps = _qualifying_laps(sessions, session_results, laps).select(
        *CAR_KEY, *entrant_columns, "lap_time_ms"
    )
    return rank_by_lap_time(best_laps).select(
        *CAR_KEY,
        "rank",
        *entrant_columns,
        expr("lap_time_ms / 1000 AS lap_time_s"),
        expr("(lap_time_ms - best_ms) / 1000 AS gap_s"),
        gap_label("(lap_time_ms - best_ms)", "POLE", "s").alias("gap_label"),
        format_lap_time("best_ms").alias("pole_time"),
    )


def sector_gaps(
    sessions: DataFrame, session_results: DataFrame, laps: DataFrame, count: int = 10
) -> DataFrame:
    """Return sector times and gaps for the best laps of the ``count`` fastest qualifiers.

    Each gap is relative to the fastest time for that sector among those laps.
    """
    sector_times = (
        top_n_laps(_qualifying_laps(sessions, session_results, laps), count)
        .selectExpr(
            *CAR_KEY,
            "team",
            "stack(3, 1, sector1_ms, 2, sector2_ms, 3, sector3_ms) AS (sector, ms)",
        )
        .filter("ms IS NOT NULL")
    )
    window_sql = "OVER (PARTITION BY session_id, sector ORDER BY ms, driver)"
    return sector_times.selectExpr(
        "*",
        f"ms - first(ms) {window_sql} AS gap_ms",
        f"row_number() {window_sql} AS sector_rank",
    ).select(
        *CAR_KEY,
        "sector",
        "team",
        expr("ms / 1000 AS sector_time_s"),
        expr("gap_ms / 1000 AS gap_s"),
        gap_label("gap_ms", "BEST").alias("gap_label"),
        "sector_rank",
    )

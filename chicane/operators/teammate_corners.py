"""Compare teammates' fastest laps on the same compound and aggregate the gap by corner type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.operators.classification import join_sessions
from chicane.operators.corners import (
    compare_laps,
    corner_time_loss,
    to_fastest_lap_pairs,
)
from chicane.operators.laps import FASTEST, personal_best_laps

# Corners taken below this speed, in km/h, are low-speed corners.
LOW_SPEED_LIMIT = 150.0

_TEAM_SESSION_KEY = ["session_id", "team"]
_TEAMMATE_PAIR_KEY = ["year", "team", "driver_a", "driver_b"]
_LAP_ATTRIBUTES = ["lap_number", "lap_start_ms", "lap_time_ms", "compound"]


def teammate_laps(
    sessions: DataFrame, session_results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return the fastest laps and their gap for each team with exactly two drivers in a session."""
    teammate_pairs = (
        join_sessions(session_results.filter("team IS NOT NULL"), sessions, "year")
        .groupBy("year", *_TEAM_SESSION_KEY)
        .agg(
            expr("count(DISTINCT driver) AS drivers"),
            expr("min(driver) AS driver_a"),
            expr("max(driver) AS driver_b"),
        )
        .filter("drivers = 2")
    )
    best_laps = personal_best_laps(laps)
    lap_columns = []
    for side in "ab":
        aliases = (f"{name} AS {name}_{side}" for name in ["driver", *_LAP_ATTRIBUTES])
        join_key = ["session_id", f"driver_{side}"]
        teammate_pairs = teammate_pairs.join(
            best_laps.selectExpr("session_id", *aliases), join_key, "left"
        )
        lap_columns += [f"{name}_{side}" for name in _LAP_ATTRIBUTES]
    gap_sql = "(lap_time_ms_b - lap_time_ms_a) / 1000 AS lap_gap_s"
    return teammate_pairs.selectExpr(
        "session_id", *_TEAMMATE_PAIR_KEY, *lap_columns, gap_sql
    )


def compare_teammates(teammate_pairs: DataFrame, car_samples: DataFrame) -> DataFrame:
    """Compare telemetry for the :func:`teammate_laps` pairs driven on the same compound."""
    same_compound = teammate_pairs.filter("compound_a = compound_b")
    driver_pairs = same_compound.selectExpr(
        f"struct({', '.join(_TEAMMATE_PAIR_KEY)}) AS pair_id",
        "session_id",
        "driver_a AS ref_driver",
        "driver_b AS comp_driver",
    )
    lap_columns = ["driver", "lap_number", "lap_start_ms", "lap_time_ms"]
    stack_args = ", ".join(f"{name}_{side}" for side in "ab" for name in lap_columns)
    selected_laps = same_compound.selectExpr(
        "session_id",
        f"'{FASTEST}' AS choice",
        f"stack(2, {stack_args}) AS ({', '.join(lap_columns)})",
    )
    return compare_laps(to_fastest_lap_pairs(driver_pairs), selected_laps, car_samples)


def classify_corner_losses(
    comparisons: DataFrame,
    sessions: DataFrame,
    low_speed_limit: float = LOW_SPEED_LIMIT,
) -> DataFrame:
    """Return ``driver_b``'s time loss per corner, classified by ``driver_a``'s corner speed."""
    corner_type_sql = (
        f"IF(round(corner_speed, 6) < {low_speed_limit}D, 'low_speed', 'high_speed')"
    )
    return corner_time_loss(comparisons, sessions, speeds=True).selectExpr(
        "pair_id.*", "* EXCEPT (pair_id)", f"{corner_type_sql} AS corner_type"
    )


def uncomparable_teammates(
    teammate_pairs: DataFrame, comparisons: DataFrame, losses: DataFrame
) -> DataFrame:
    """Return the :func:`teammate_laps` pairs that have no corner losses, with a ``reason``."""
    compared = comparisons.selectExpr("session_id", "pair_id.team", "true AS compared")
    reason_sql = """CASE WHEN lap_gap_s IS NULL THEN 'no_timed_lap'
                     WHEN compound_a IS NULL OR compound_b IS NULL THEN 'unknown_tyres'
                     WHEN compound_a <> compound_b THEN 'different_tyres'
                     WHEN compared IS NULL THEN 'no_telemetry'
                     ELSE 'no_corners' END"""
    return (
        teammate_pairs.join(
            losses.select(*_TEAM_SESSION_KEY).distinct(), _TEAM_SESSION_KEY, "left_anti"
        )
        .join(compared, _TEAM_SESSION_KEY, "left")
        .selectExpr("session_id", *_TEAMMATE_PAIR_KEY, f"{reason_sql} AS reason")
    )


def losses_by_corner_type(losses: DataFrame) -> DataFrame:
    """Aggregate ``driver_b``'s time loss by year, teammate pair and corner type."""
    return losses.groupBy(*_TEAMMATE_PAIR_KEY, "corner_type").agg(
        expr("count(DISTINCT session_id) AS sessions"),
        expr("count(*) AS corners"),
        expr("sum(time_lost_s) AS total_loss_s"),
        expr("avg(time_lost_s) AS mean_loss_s"),
    )

"""Rank drivers by official session results and select the drivers to include in an analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, posexplode

from chicane.functions.parsing import parse_decimal
from chicane.operators.ranking import Order, rank_within_groups, top_n_per_group
from chicane.operators.skew import measure_lookup, lookup_join

SESSION_KEY = ["session_id"]
EVENT_KEY = ["year", "round"]


def _parse_numeric_columns(session_results: DataFrame, *columns: str) -> DataFrame:
    return session_results.withColumns(
        {column: parse_decimal(column) for column in columns}
    )


def _finishing_order() -> Order:
    return [asc_nulls_last("position"), "driver"]


def filter_sessions_by_type(sessions: DataFrame, *session_types: str) -> DataFrame:
    return sessions.filter(col("session_type").isin(*session_types))


def join_sessions(df: DataFrame, sessions: DataFrame, *columns: str) -> DataFrame:
    """Join results or laps to ``sessions``, keeping matched rows and adding the session ``columns``."""
    return lookup_join(
        df,
        measure_lookup(sessions.select(*SESSION_KEY, *columns)),
        SESSION_KEY,
        ["driver"],
    )


def race_classification(session_results: DataFrame) -> DataFrame:
    """Rank each session's drivers by official position, with unclassified drivers last."""
    results = _parse_numeric_columns(session_results, "position", "points").drop("grid")
    return rank_within_groups(results, SESSION_KEY, _finishing_order()).selectExpr(
        "session_id",
        "driver",
        "rank",
        "position",
        "full_name",
        "team",
        "points",
        "status",
        "time_ms",
    )


def top_finishers(session_results: DataFrame, n: int) -> DataFrame:
    """Return ``session_id``, ``driver`` and ``rank`` for the top ``n`` finishers in each session."""
    results = _parse_numeric_columns(session_results, "position")
    top_results = top_n_per_group(results, SESSION_KEY, _finishing_order(), n)
    return top_results.select("session_id", "driver", "rank")


def rank_named_drivers(sessions: DataFrame, drivers: Sequence[str]) -> DataFrame:
    """Rank ``drivers`` in list order for each session, with the schema of :func:`top_finishers`."""
    exploded_drivers = posexplode(lit(list(drivers))).alias("place", "driver")
    return sessions.select("session_id", exploded_drivers).selectExpr(
        "session_id", "driver", "place + 1 AS rank"
    )


def positions_gained(session_results: DataFrame) -> DataFrame:
    """Compute positions gained from grid to finish. A pit-lane start is grid 0, so shows as a loss."""
    position_changes = (
        _parse_numeric_columns(session_results, "grid", "position")
        .filter("grid IS NOT NULL AND position IS NOT NULL")
        .selectExpr(
            "session_id",
            "driver",
            "team",
            "grid",
            "position",
            "grid - position AS gained",
            """CASE WHEN grid > position THEN 'gained'
                    WHEN grid < position THEN 'lost'
                    ELSE 'level' END AS movement""",
        )
    )
    return rank_within_groups(
        position_changes, SESSION_KEY, ["grid", "driver"], "grid_order"
    )

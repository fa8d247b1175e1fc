"""Race pace statistics over quick laps.

``drivers`` arguments select the drivers to include per session; see ``top_finishers`` and
``rank_named_drivers`` in :mod:`chicane.operators.classification`. Exact quantiles use bounded
memory here: they buffer only distinct times, and quick laps span just a few thousand milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.numbers import approx_quantiles
from chicane.operators.classification import (
    EVENT_KEY,
    SESSION_KEY,
    join_sessions,
    filter_sessions_by_type,
)
from chicane.operators.laps import CAR_KEY, LAP_KEY, quick_laps, quick_laps_for_drivers
from chicane.operators.ranking import row_number_in_group
from chicane.operators.season import championship_sessions
from chicane.operators.skew import skew_semi_join


def lap_time_evolution(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the drivers' lap times in seconds, for laps that are quick in their session."""
    return quick_laps_for_drivers(laps, drivers).selectExpr(
        *LAP_KEY, "rank", "lap_time_ms / 1000 AS lap_time_s"
    )


def race_pace_distribution(
    laps: DataFrame, drivers: DataFrame, min_laps: int = 3
) -> DataFrame:
    """Compute box plot statistics for the drivers' quick laps, ranked by median.

    The whiskers extend to the furthest laps within 1.5 times the IQR of the quartiles.
    """
    lap_stats = (
        quick_laps_for_drivers(laps, drivers.select(*CAR_KEY))
        .groupBy(*CAR_KEY)
        .agg(
            expr("count(*) AS quick_laps"),
            expr("percentile(lap_time_ms, array(0.25, 0.5, 0.75)) AS q"),
            expr("collect_set(lap_time_ms) AS times"),
        )
        .filter(f"quick_laps >= {min_laps}")
    )
    max_whisker_sql = "1.5 * (q[2] - q[0])"
    return lap_stats.withColumns(
        {
            "times": expr(
                f"filter(times, t -> t >= q[0] - {max_whisker_sql} AND t <= q[2] + {max_whisker_sql})"
            ),
            "pace_rank": row_number_in_group(SESSION_KEY, [expr("q[1]"), "driver"]),
        }
    ).selectExpr(
        *CAR_KEY,
        "pace_rank",
        "quick_laps",
        "array_min(times) / 1000 AS whisker_low_s",
        "q[0] / 1000 AS q1_s",
        "q[1] / 1000 AS median_s",
        "q[2] / 1000 AS q3_s",
        "array_max(times) / 1000 AS whisker_high_s",
    )


def pace_across_sessions(
    sessions: DataFrame, laps: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute the median pace of each race's ``drivers`` in its qualifying, sprint and race.

    Quick laps are relative to the driver's own best. Sessions with no quick laps still get a row.
    """
    race_drivers = (
        filter_sessions_by_type(sessions, "R")
        .join(drivers, "session_id")
        .selectExpr(*EVENT_KEY, "driver", "rank AS race_rank")
    )
    event_sessions = filter_sessions_by_type(sessions, "Q", "S", "R").select(
        *EVENT_KEY, "session_id", "session_type"
    )
    driver_sessions = race_drivers.join(event_sessions, EVENT_KEY)
    driver_laps = skew_semi_join(
        laps.select(*LAP_KEY, "lap_time_ms"), driver_sessions, CAR_KEY, LAP_KEY
    )
    medians = (
        quick_laps(driver_laps, "driver")
        .groupBy(*CAR_KEY)
        .agg(
            expr("count(*) AS laps"), expr("median(lap_time_ms) / 1000 AS median_lap_s")
        )
    )
    return driver_sessions.join(medians, CAR_KEY, "left").selectExpr(
        *EVENT_KEY,
        "driver",
        "session_type",
        "race_rank",
        "coalesce(laps, 0) AS quick_laps",
        "median_lap_s",
    )


def approx_pace_quartiles(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Approximate quick-lap quartiles per driver and year, as ratios to each race's best lap."""
    quartiles = approx_quantiles("lap_time_ms / best_ms", [0.25, 0.5, 0.75])
    race_laps = join_sessions(
        laps.filter("lap_time_ms > 0"), championship_sessions(sessions), "year"
    )
    return (
        quick_laps(race_laps, keep=["year"])
        .groupBy("year", "driver")
        .agg(expr("count(*) AS quick_laps"), quartiles.alias("q"))
        .selectExpr(
            "year", "driver", "quick_laps", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
        )
    )

"""Lap selection: quick laps, fastest laps and laps requested by an analyst.

Laps can be heavily skewed towards one session, so nothing here runs a window over all of a
session's laps. The session's best time is aggregated and joined back instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.racing import QUICK_LAP_PERCENT, is_quick
from chicane.operators.classification import SESSION_KEY
from chicane.operators.ranking import (
    first_per_group,
    rank_within_groups,
    top_n_per_group,
)
from chicane.operators.skew import skew_semi_join, with_group_aggregates

CAR_KEY = ["session_id", "driver"]
LAP_KEY = [*CAR_KEY, "lap_number"]
FASTEST = "fastest"

_BEST_LAP_ORDER = ["lap_time_ms", "lap_number"]
_FASTEST_DRIVER_ORDER = ["lap_time_ms", "driver"]


def _filter_timed_laps(laps: DataFrame) -> DataFrame:
    # Spark infers the key filters on only some branches. Explicit filters let all reuse a shuffle.
    return laps.filter(
        "lap_time_ms IS NOT NULL AND session_id IS NOT NULL AND driver IS NOT NULL"
    )


def quick_laps(
    laps: DataFrame,
    scope: str = "session",
    keep: Sequence[str] = (),
    percent: float = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Return distinct laps strictly under ``percent`` of the session's or driver's ``best_ms``.

    This drops pit, safety-car and untimed laps. ``keep`` lists additional lap columns to retain.
    """
    timed_laps = _filter_timed_laps(laps).select(*LAP_KEY, "lap_time_ms", *keep)
    if scope == "session":
        laps_with_best = with_group_aggregates(
            timed_laps, SESSION_KEY, LAP_KEY, expr("min(lap_time_ms) AS best_ms")
        )
    elif scope == "driver":
        driver_best_sql = (
            "min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS best_ms"
        )
        laps_with_best = timed_laps.selectExpr("*", driver_best_sql)
    else:
        raise ValueError(f"The scope is 'session' or 'driver', not {scope!r}")
    return laps_with_best.filter(is_quick("lap_time_ms", "best_ms", percent)).distinct()


def quick_laps_for_drivers(
    laps: DataFrame, drivers: DataFrame, percent: float = QUICK_LAP_PERCENT
) -> DataFrame:
    """Return the laps of the selected ``drivers`` that are quick relative to the session's best.

    The best time is joined to the small ``drivers`` table rather than to the laps, which avoids
    shuffling other drivers' laps by session.
    """
    timed_laps = _filter_timed_laps(laps).select(*LAP_KEY, "lap_time_ms")
    session_bests = timed_laps.groupBy(*SESSION_KEY).agg(
        expr("min(lap_time_ms) AS best_ms")
    )
    driver_laps = timed_laps.join(drivers.join(session_bests, SESSION_KEY), CAR_KEY)
    return driver_laps.filter(is_quick("lap_time_ms", "best_ms", percent)).distinct()


def quick_laps_with_session_flag(
    laps: DataFrame, percent: float = QUICK_LAP_PERCENT
) -> DataFrame:
    """Return each driver's own quick laps, flagging those that are also quick for the session."""
    timed_laps = _filter_timed_laps(laps).select(*LAP_KEY, "lap_time_ms")
    driver_bests = timed_laps.groupBy(*CAR_KEY).agg(
        expr("min(lap_time_ms) AS driver_best_ms")
    )
    best_times = with_group_aggregates(
        driver_bests,
        SESSION_KEY,
        ["driver"],
        expr("min(driver_best_ms) AS session_best_ms"),
    )
    return (
        timed_laps.join(best_times, CAR_KEY)
        .filter(is_quick("lap_time_ms", "driver_best_ms", percent))
        .distinct()
        .withColumn(
            "session_quick", is_quick("lap_time_ms", "session_best_ms", percent)
        )
    )


def personal_best_laps(laps: DataFrame) -> DataFrame:
    """Return each driver's fastest lap per session, breaking ties by earliest lap."""
    return first_per_group(_filter_timed_laps(laps), CAR_KEY, _BEST_LAP_ORDER)


def rank_by_lap_time(best_laps: DataFrame) -> DataFrame:
    """Add the session ``rank`` and the session's ``best_ms``. Expects one lap per driver."""
    return rank_within_groups(
        best_laps, SESSION_KEY, _FASTEST_DRIVER_ORDER, best_ms="lap_time_ms"
    )


def top_n_laps(best_laps: DataFrame, count: int) -> DataFrame:
    """Return each session's ``count`` fastest laps with ``rank``. Expects one lap per driver."""
    return top_n_per_group(best_laps, SESSION_KEY, _FASTEST_DRIVER_ORDER, count)


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Rank each driver's fastest lap in its session. ``top_three`` also requires a quick lap."""
    output_columns = [*LAP_KEY, "lap_time_ms", "compound", "tyre_life"]
    is_top_three = expr("rank <= 3") & is_quick("lap_time_ms", "best_ms")
    return rank_by_lap_time(personal_best_laps(laps.select(*output_columns))).select(
        *output_columns, "rank", is_top_three.alias("top_three")
    )


def fastest_drivers(laps: DataFrame, count: int = 3) -> DataFrame:
    """Return the best laps of each session's ``count`` fastest drivers, keeping only quick laps."""
    return (
        top_n_laps(personal_best_laps(laps), count)
        .selectExpr("*", "min(lap_time_ms) OVER (PARTITION BY session_id) AS best_ms")
        .filter(is_quick("lap_time_ms", "best_ms"))
        .drop("best_ms")
    )


def select_laps(laps: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the timed lap matching each distinct ``session_id``, ``driver`` and ``choice``.

    A choice is a lap number as a string, or ``fastest``. Unmatched choices produce no row.
    """
    choice_key = [*CAR_KEY, "choice"]
    laps_by_choice = _filter_timed_laps(laps).selectExpr(
        "*", f"explode(array(string(lap_number), '{FASTEST}')) AS choice"
    )
    candidates = skew_semi_join(laps_by_choice, choices, choice_key, ["lap_number"])
    return first_per_group(candidates, choice_key, _BEST_LAP_ORDER)

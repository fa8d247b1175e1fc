"""Tyre strategy and degradation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from chicane.functions.racing import COMPOUNDS
from chicane.operators.classification import join_sessions, filter_sessions_by_type
from chicane.operators.laps import CAR_KEY, LAP_KEY, quick_laps

MIN_LAPS = 8

# Two regressors are treated as collinear once their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def tyre_strategy(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the compound and stint per lap for ``drivers``, including slow and untimed laps."""
    compound = col("compound")
    return (
        laps.filter("compound IS NOT NULL AND stint IS NOT NULL")
        .join(drivers, CAR_KEY)
        .select(
            *LAP_KEY,
            "rank",
            "stint",
            when(compound.isin(*COMPOUNDS), compound)
            .otherwise("UNKNOWN")
            .alias("compound"),
            expr("lap_number - 1 AS span_start"),
        )
        .distinct()
    )


def _filter_laps_with_tyre_data(laps: DataFrame, *extra_columns: str) -> DataFrame:
    quick_laps_df = quick_laps(laps, keep=["compound", "tyre_life", *extra_columns])
    return quick_laps_df.filter(
        col("compound").isin(*COMPOUNDS) & expr("tyre_life IS NOT NULL")
    )


def degradation_lines(laps: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Fit a least-squares line of lap time in seconds on tyre age, per session and compound.

    All drivers' quick laps are pooled. The coefficients are null if every lap has the same tyre
    age. They are computed from sums of small integers, so they do not depend on summation order.
    """
    age_sql = "double(tyre_life)"
    time_loss_sql = "double(lap_time_ms - best_ms)"
    denominator = "(laps * s_xx - s_x * s_x)"
    sums = (
        _filter_laps_with_tyre_data(laps)
        .groupBy("session_id", "compound", "best_ms")
        .agg(
            expr("count(*) AS laps"),
            expr(f"min({age_sql}) AS newest"),
            expr(f"max({age_sql}) AS oldest"),
            expr(f"sum({age_sql}) AS s_x"),
            expr(f"sum({time_loss_sql}) AS s_y"),
            expr(f"sum({age_sql} * {age_sql}) AS s_xx"),
            expr(f"sum({age_sql} * {time_loss_sql}) AS s_xy"),
        )
    )
    return sums.filter(f"laps >= {min_laps}").selectExpr(
        "session_id",
        "compound",
        "laps",
        "newest",
        "oldest",
        f"try_divide(laps * s_xy - s_x * s_y, 1000 * {denominator}) AS slope",
        f"try_divide(best_ms * {denominator} + s_y * s_xx - s_x * s_xy, 1000 * {denominator}) AS intercept",
    )


def tyre_degradation(fitted_lines: DataFrame) -> DataFrame:
    """Report each of the ``degradation_lines`` as seconds lost per lap and pace on new tyres."""
    return fitted_lines.selectExpr(
        "session_id",
        "compound",
        "laps",
        "round(slope, 4) AS deg_rate_s_per_lap",
        "round(intercept, 3) AS base_lap_s",
    )


def tyre_degradation_curve(fitted_lines: DataFrame, num_points: int = 50) -> DataFrame:
    """Evaluate each of the ``degradation_lines`` at even steps over the observed tyre ages."""
    if num_points < 2:
        raise ValueError("A curve needs at least two points.")
    age_sql = f"newest + (oldest - newest) * point / {num_points - 1}"
    return (
        fitted_lines.filter("newest < oldest")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr(
            "session_id",
            "compound",
            "point",
            f"{age_sql} AS tyre_age",
            f"intercept + slope * ({age_sql}) AS fitted_lap_s",
        )
    )


def fuel_corrected_degradation(
    sessions: DataFrame, laps: DataFrame, min_laps: int = MIN_LAPS
) -> DataFrame:
    """Fit ``seconds = c + wear * tyre_life + fuel * lap_number`` per year and compound.

    ``c`` is a fixed effect per driver and race. Centring within those groups removes the fixed
    effects, which leaves six sums per compound and a 2x2 linear system.

    The regressors are tyre age ``a`` and the lap ``f`` on which the tyres were fitted; ``t`` is lap
    time. Unlike age and lap number they are far from collinear, and ``f`` has exactly zero variance
    if no driver used the compound in two stints. Wear and fuel are then unidentifiable and null.
    """
    terms = {
        "a": "tyre_life",
        "f": "double(lap_number) - tyre_life",
        "t": "lap_time_ms / 1000",
    }
    moments = ["aa", "af", "ff", "at", "ft", "tt"]
    per_car = (
        _filter_laps_with_tyre_data(
            join_sessions(laps, filter_sessions_by_type(sessions, "R"), "year"), "year"
        )
        .groupBy("year", *CAR_KEY, "compound")
        .agg(
            expr("count(*) AS laps"),
            *(
                expr(f"regr_sxy({terms[x]}, {terms[y]}) AS s_{x}{y}")
                for x, y in moments
            ),
        )
    )
    pooled = (
        per_car.groupBy("year", "compound")
        .agg(
            expr("sum(laps) AS laps"), *(expr(f"sum(s_{m}) AS s_{m}") for m in moments)
        )
        .filter(f"laps >= {min_laps}")
    )
    determinant = "(s_aa * s_ff - s_af * s_af)"
    safe_determinant = f"IF({determinant} > {_COLLINEARITY_TOLERANCE} * s_aa * s_ff, {determinant}, NULL)"
    explained_sum_of_squares = """coalesce(
        per_age * s_at + per_fitting * s_ft,
        try_divide(s_at * s_at, s_aa), try_divide(s_ft * s_ft, s_ff), 0)"""
    return pooled.selectExpr(
        "*",
        f"(s_at * s_ff - s_ft * s_af) / {safe_determinant} AS per_age",
        f"(s_ft * s_aa - s_at * s_af) / {safe_determinant} AS per_fitting",
    ).selectExpr(
        "year",
        "compound",
        "laps",
        "per_age - per_fitting AS wear_s_per_lap",
        "per_fitting AS fuel_s_per_lap",
        f"sqrt(greatest(s_tt - {explained_sum_of_squares}, 0) / laps) AS rmse_s",
    )

"""Interpolate track positions for lap traces from the separately sampled position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.numbers import is_finite
from chicane.functions.series import interpolate_series
from chicane.operators.frames import union_all
from chicane.operators.laps import CAR_KEY, LAP_KEY
from chicane.operators.ranking import running_sum
from chicane.operators.telemetry import (
    CAR_SLOT_KEY,
    LAP_INTERVAL_COLUMNS,
    LAP_LAST_MS_SQL,
    CONTROL_CHANNELS,
    explode_laps_by_slot,
    time_period_sql,
    with_time_slot,
    filter_timed_laps,
    clean_samples,
)

_FIRST_PERIOD = time_period_sql("lap_start_ms")
_LAST_PERIOD = f"coalesce({time_period_sql(LAP_LAST_MS_SQL)}, {2**63 - 1})"


def _group_fixes_by_period(position_samples: DataFrame) -> DataFrame:
    """Collect distinct, finite position fixes into one time-ordered array per car and period."""
    group_columns = [*CAR_SLOT_KEY, "period"]
    # Spark infers this filter on only one branch. An explicit filter lets both reuse a shuffle.
    not_null_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in [*group_columns, "session_time_ms"]
    )
    return (
        with_time_slot(position_samples.filter(is_finite("x", "y")))
        .selectExpr("*", f"{time_period_sql('session_time_ms')} AS period")
        .filter(not_null_sql)
        .groupBy(*group_columns)
        .agg(
            expr(
                "sort_array(collect_set(struct(session_time_ms AS at, x, y))) AS fixes"
            )
        )
    )


def _get_fixes_during_laps(laps: DataFrame, period_fixes: DataFrame) -> DataFrame:
    """Return the fixes in each period that overlaps a lap."""
    joined = explode_laps_by_slot(laps).join(period_fixes, CAR_SLOT_KEY)
    overlapping = joined.filter(f"period BETWEEN {_FIRST_PERIOD} AND {_LAST_PERIOD}")
    return overlapping.select(*LAP_INTERVAL_COLUMNS, "fixes")


def _get_boundary_fixes(laps: DataFrame, period_fixes: DataFrame) -> DataFrame:
    """Return the nearest fix before a lap's first period and after its last, across any outage.

    This as-of join sorts one row per period and two per lap, rather than every fix.
    """
    lap_bounds = laps.selectExpr(
        *LAP_INTERVAL_COLUMNS,
        f"stack(2, {_FIRST_PERIOD}, -1, {_LAST_PERIOD}, 1) AS (period, side)",
    )
    period_bounds = period_fixes.selectExpr(
        *CAR_KEY,
        "period",
        "0 AS side",
        "fixes[0] AS earliest",
        "element_at(fixes, -1) AS latest",
    )
    window_sql = (
        "IGNORE NULLS OVER (PARTITION BY session_id, driver ORDER BY period, side)"
    )
    nearest_fix_sql = (
        f"IF(side < 0, lag(latest) {window_sql}, lead(earliest) {window_sql})"
    )
    return (
        union_all([lap_bounds, period_bounds])
        .selectExpr(*LAP_INTERVAL_COLUMNS, "side", f"{nearest_fix_sql} AS fix")
        .filter("side <> 0 AND fix IS NOT NULL")
        .selectExpr(*LAP_INTERVAL_COLUMNS, "array(fix) AS fixes")
    )


def add_positions(
    traces: DataFrame, laps: DataFrame, position_samples: DataFrame
) -> DataFrame:
    """Add ``x`` and ``y`` arrays to the traces of ``laps``, linearly interpolated between fixes.

    Times outside a car's first and last fix use the nearest fix. A car with no fixes gets nulls.
    """
    laps = filter_timed_laps(laps.select(*LAP_INTERVAL_COLUMNS)).distinct()
    period_fixes = _group_fixes_by_period(position_samples)
    lap_fixes = (
        _get_fixes_during_laps(laps, period_fixes)
        .unionByName(_get_boundary_fixes(laps, period_fixes))
        .groupBy(*LAP_INTERVAL_COLUMNS)
        .agg(expr("flatten(sort_array(collect_list(fixes))) AS fixes"))
    )
    traces_with_fixes = traces.join(lap_fixes, LAP_INTERVAL_COLUMNS, "left").selectExpr(
        "*", "transform(time_ms, ms -> lap_start_ms + ms) AS clock"
    )
    coordinates = (
        interpolate_series("fixes.at", f"fixes.{axis}", "clock").alias(axis)
        for axis in "xy"
    )
    return traces_with_fixes.select(*traces.columns, *coordinates)


def _lap_starts(laps: DataFrame) -> DataFrame:
    """Return each car's lap start times, with all of its ``laps`` in progress at that time."""
    active_laps_sql = (
        "filter(own, lap -> lap.start <= moment AND moment - lap.start < lap.length)"
    )
    lap_struct_sql = "struct(lap_number, lap_start_ms AS start, lap_time_ms AS length)"
    return (
        filter_timed_laps(laps)
        .groupBy(*CAR_KEY)
        .agg(expr(f"collect_set({lap_struct_sql}) AS own"))
        .selectExpr(*CAR_KEY, "own", "explode(own.start) AS moment")
        .selectExpr(*CAR_KEY, "moment", f"{active_laps_sql} AS laps")
    )


def _interpolate_axis_sql(axis: str) -> str:
    slope_sql = f"(next_fix.{axis} - last_fix.{axis}) / (double(next_fix.moment) - last_fix.moment)"
    interpolated_sql = (
        f"last_fix.{axis} + {slope_sql} * (double(moment) - last_fix.moment)"
    )
    return f"coalesce({interpolated_sql}, last_fix.{axis}, next_fix.{axis}) AS {axis}"


def lap_telemetry(
    laps: DataFrame, car_samples: DataFrame, position_samples: DataFrame
) -> DataFrame:
    """Return every lap's samples with all channels, cumulative distance and track position.

    Both feeds are read and shuffled once, unioned with the lap starts into one timeline per car.
    ``lag`` and ``lead`` then find each sample's laps, neighbouring fixes and duplicates.
    """
    timestamp_sql = "session_time_ms AS moment"
    channels = ["speed", *CONTROL_CHANNELS]
    fixes = position_samples.filter(is_finite("x", "y"))
    timeline = union_all(
        [
            clean_samples(car_samples).selectExpr(*CAR_KEY, timestamp_sql, *channels),
            fixes.selectExpr(
                *CAR_KEY, timestamp_sql, f"struct({timestamp_sql}, x, y) AS fix"
            ),
            _lap_starts(laps),
        ]
    ).withColumn("sampled_at", expr("IF(speed IS NULL, NULL, moment)"))
    window_sql = "IGNORE NULLS OVER (PARTITION BY session_id, driver ORDER BY moment, sampled_at)"
    samples = (
        timeline.selectExpr(
            *CAR_KEY,
            "moment",
            *channels,
            f"lag(laps) {window_sql} AS laps",
            f"lag(sampled_at) {window_sql} AS last_sampled_at",
            f"lag(fix) {window_sql} AS last_fix",
            f"lead(fix) {window_sql} AS next_fix",
        )
        .filter("speed IS NOT NULL AND moment IS DISTINCT FROM last_sampled_at")
        .selectExpr("*", "inline(laps)")
        .filter("moment - start < length")
        .selectExpr(
            *LAP_KEY,
            "moment - start AS time_ms",
            *channels,
            "speed * (moment - greatest(start, last_sampled_at)) AS distance",
            *map(_interpolate_axis_sql, "xy"),
        )
    )
    return samples.withColumn(
        "distance", running_sum(LAP_KEY, ["time_ms"], "distance") / 3600
    )

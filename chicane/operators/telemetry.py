"""Split car telemetry into laps and compute the distance along each lap.

A *trace* is one row per lap, with a time-ordered array per channel. Its size is bounded, as a lap
has at most one distinct sample per millisecond. Joins and comparisons then shuffle one row per lap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from chicane.functions.numbers import nan_to_null, approx_quantiles
from chicane.functions.series import cumulative_distance
from chicane.operators.laps import CAR_KEY, LAP_KEY, personal_best_laps
from chicane.operators.skew import broadcast_if_small, skew_semi_join

LAP_INTERVAL_COLUMNS = [*LAP_KEY, "lap_start_ms", "lap_time_ms"]
CONTROL_CHANNELS = ("throttle", "brake", "gear")
CAR_SLOT_KEY = [*CAR_KEY, "time_slot"]
LAP_LAST_MS_SQL = "try_add(lap_start_ms, lap_time_ms - 1)"

# The range join of laps to samples bins session time into periods of 2^17 ms (about two minutes).
# A time slot is the period index modulo the slot count, which caps the fan-out of very long laps.
_PERIOD_BITS = 17
_MAX_TIME_SLOT = 2**12 - 1


def time_period_sql(time_ms: str) -> str:
    """Return SQL for the index of the period that contains ``time_ms``."""
    return f"shiftright({time_ms}, {_PERIOD_BITS})"


def clean_samples(car_samples: DataFrame) -> DataFrame:
    """Keep samples with a finite, non-negative speed and convert NaN throttle values to null."""
    valid_samples = car_samples.filter("speed >= 0 AND speed < double('inf')")
    return valid_samples.withColumn("throttle", nan_to_null("throttle"))


def with_time_slot(samples: DataFrame) -> DataFrame:
    """Add each sample's ``time_slot``."""
    return samples.selectExpr(
        "*", f"{time_period_sql('session_time_ms')} & {_MAX_TIME_SLOT} AS time_slot"
    )


def filter_timed_laps(laps: DataFrame) -> DataFrame:
    """Keep laps with a start time and a positive duration, as only these can match samples."""
    return laps.filter("lap_start_ms IS NOT NULL AND lap_time_ms > 0")


def explode_laps_by_slot(laps: DataFrame) -> DataFrame:
    """Explode each timed lap into one row per ``time_slot`` that it overlaps."""
    first_period = time_period_sql("lap_start_ms")
    last_period = time_period_sql(LAP_LAST_MS_SQL)
    return (
        filter_timed_laps(laps)
        .selectExpr(
            "*",
            f"explode(sequence({first_period}, least({last_period}, {first_period} + {_MAX_TIME_SLOT}))) AS _n",
        )
        .selectExpr(*laps.columns, f"_n & {_MAX_TIME_SLOT} AS time_slot")
    )


def filter_laps_with_telemetry(
    laps: DataFrame, car_samples: DataFrame, join_key: Sequence[str] = CAR_KEY
) -> DataFrame:
    """Keep laps whose car, or session, has telemetry, matched on ``join_key``. Most have none."""
    return skew_semi_join(
        laps.select(*LAP_INTERVAL_COLUMNS),
        car_samples.select(*join_key).distinct(),
        join_key,
        LAP_KEY,
    )


def collect_lap_samples(
    laps: DataFrame, car_samples: DataFrame, channels: Sequence[str] = ()
) -> DataFrame:
    """Collect a deduplicated ``samples`` array for each distinct row of ``laps`` that has samples.

    A lap includes its start and excludes its end. A sample holds ``time_ms`` since the lap start,
    ``speed`` and the other ``channels``. The time slot is part of the join key, so a sample is
    compared with only a few nearby laps. Partial aggregation removes duplicates before the shuffle.
    """
    lap_slots = broadcast_if_small(explode_laps_by_slot(laps))
    fields = ", ".join(
        ["session_time_ms - lap_start_ms AS time_ms", "speed", *channels]
    )
    return (
        with_time_slot(clean_samples(car_samples))
        .join(lap_slots, CAR_SLOT_KEY)
        .filter(
            "session_time_ms >= lap_start_ms AND session_time_ms - lap_start_ms < lap_time_ms"
        )
        .groupBy(*laps.columns)
        .agg(expr(f"collect_set(struct({fields})) AS samples"))
    )


def lap_traces(
    laps: DataFrame, car_samples: DataFrame, channels: Sequence[str] = ()
) -> DataFrame:
    """Build ``time_ms``, ``speed``, ``channels`` and ``distance`` arrays for each sampled lap."""
    array_exprs = [
        f"samples.{name} AS {name}" for name in ("time_ms", "speed", *channels)
    ]
    return (
        collect_lap_samples(laps, car_samples, channels)
        .withColumn("samples", sort_array("samples"))
        .selectExpr(*laps.columns, *array_exprs)
        .withColumn("distance", cumulative_distance("time_ms", "speed"))
    )


def explode_traces(traces: DataFrame) -> DataFrame:
    """Explode each trace's arrays by position into one row per sample, repeating other columns."""
    array_columns = [name for name, dtype in traces.dtypes if dtype.startswith("array")]
    indexed = traces.selectExpr(
        "*", f"explode(sequence(0, size({array_columns[0]}) - 1)) AS _sample"
    )
    return indexed.selectExpr(
        *(
            f"{name}[_sample] AS {name}" if name in array_columns else name
            for name in traces.columns
        )
    )


def head_to_head_laps(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the fastest laps of the ``drivers`` ranked 1 and 2, in sessions where both have one.

    ``slot`` is the rank, and ``lap_gap_s`` is the first driver's lap time minus the second's.
    """
    top_two = drivers.filter("rank <= 2").selectExpr(*CAR_KEY, "rank AS slot")
    lap_time_template = (
        "max(IF(slot = {}, lap_time_ms, NULL)) OVER (PARTITION BY session_id)"
    )
    gap_sql = f"({lap_time_template.format(1)} - {lap_time_template.format(2)}) / 1000"
    return (
        personal_best_laps(laps)
        .join(top_two, CAR_KEY)
        .selectExpr(*LAP_INTERVAL_COLUMNS, "slot", f"{gap_sql} AS lap_gap_s")
        .filter("lap_gap_s IS NOT NULL")
    )


def telemetry_comparison(
    laps: DataFrame, car_samples: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return speed, pedals and gear by distance for two drivers' fastest laps, not resampled."""
    traces = lap_traces(head_to_head_laps(laps, drivers), car_samples, CONTROL_CHANNELS)
    return explode_traces(traces).selectExpr(
        "session_id",
        "slot",
        "time_ms",
        "driver",
        "lap_number",
        "distance",
        "speed",
        *CONTROL_CHANNELS,
        "lap_gap_s",
    )


def approx_speed_quantiles(
    car_samples: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Approximate each session's speed quantiles for moving cars, whether on a lap or not."""
    return (
        car_samples.filter("speed > 0 AND speed < double('inf')")
        .select(*CAR_KEY, "session_time_ms", "speed")
        .distinct()
        .groupBy("session_id")
        .agg(
            expr("count(*) AS samples"),
            approx_quantiles(
                "speed", [percentile / 100 for percentile in percentiles]
            ).alias("q"),
        )
        .selectExpr(
            "session_id",
            "samples",
            *(f"q[{i}] AS p{p:02}" for i, p in enumerate(percentiles)),
        )
    )

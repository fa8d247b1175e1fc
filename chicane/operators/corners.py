"""Compare laps by distance and attribute the time lost or gained to each corner.

A *pair* identifies a benchmark lap (``ref_driver``, ``ref_lap``) and a comparison lap
(``comp_driver``, ``comp_lap``) in one session. A null lap number selects that driver's fastest lap.
Data is partitioned by lap and then by pair, never by session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from chicane.functions.series import interpolate_series, time_delta_seconds
from chicane.operators.classification import SESSION_KEY
from chicane.operators.laps import (
    CAR_KEY,
    FASTEST,
    LAP_KEY,
    personal_best_laps,
    select_laps,
)
from chicane.operators.ranking import aggregate_with_median
from chicane.operators.skew import (
    measure_lookup,
    lookup_join,
    skew_join,
    with_group_aggregates,
)
from chicane.operators.telemetry import (
    LAP_INTERVAL_COLUMNS,
    lap_traces,
    explode_traces,
    filter_laps_with_telemetry,
)
from chicane.sources.files import MeasuredRows, materialize_with_metric, written

PAIR_KEY = ["pair_id", "session_id"]

_CHOSEN_LAP_KEY = [*CAR_KEY, "choice"]
_SAMPLES_PER_LAP = 500
_CORNERS_PER_TRACK = 20
_CORNER_COLUMNS = (
    "i + 1 AS corner_order",
    "c.label AS corner",
    "c.distance AS corner_distance",
)

# Round losses to the microsecond so that floating-point error cannot break a tie.
_ROUNDED_TIME_LOSS = "round(time_lost_s, 6)"


def session_corners(sessions: DataFrame) -> DataFrame:
    """Return sessions that have valid ``corners``, with the corners labelled and in track order."""
    labelled_expr = """transform(corners, (c, place) -> struct(
        c.distance AS distance, place, concat('T', c.number, coalesce(c.letter, '')) AS label))"""
    valid_expr = f"filter({labelled_expr}, c -> c.label IS NOT NULL AND abs(c.distance) < double('inf'))"
    sorted_corners = sessions.selectExpr(
        "session_id", f"sort_array({valid_expr}) AS corners"
    )
    return sorted_corners.filter("array_size(corners) > 0")


def _explode_corners(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``corners`` and select ``columns``, where ``c`` is the corner and ``i`` its index."""
    return df.selectExpr("*", "posexplode(corners) AS (i, c)").selectExpr(*columns)


def _with_corners(
    traces: DataFrame, sessions: DataFrame, salt_columns: list[str]
) -> DataFrame:
    """Join the session's ``corners`` to rows that each hold one lap's telemetry arrays."""
    corner_lookup = measure_lookup(session_corners(sessions), weight=_CORNERS_PER_TRACK)
    return lookup_join(
        traces, corner_lookup, SESSION_KEY, salt_columns, weight=_SAMPLES_PER_LAP
    )


def speed_at_corners(
    sessions: DataFrame, laps: DataFrame, car_samples: DataFrame
) -> DataFrame:
    """Interpolate speed and elapsed time at each corner for every lap that has telemetry."""
    traces = lap_traces(filter_laps_with_telemetry(laps, car_samples), car_samples)
    interpolated = _with_corners(traces, sessions, LAP_KEY).withColumns(
        {
            y: interpolate_series("distance", y, "corners.distance")
            for y in ("speed", "time_ms")
        }
    )
    return _explode_corners(
        interpolated,
        *LAP_KEY,
        *_CORNER_COLUMNS,
        "speed[i] AS speed",
        "time_ms[i] / 1000 AS elapsed_s",
    ).drop("corner")


def _choice(lap: str) -> str:
    return f"coalesce(string({lap}), '{FASTEST}')"


def _explode_lap_requests(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows: its benchmark lap and its comparison lap."""
    stack_expr = "stack(2, true, ref_driver, ref_lap, false, comp_driver, comp_lap)"
    return pairs.selectExpr(
        *PAIR_KEY, f"{stack_expr} AS (is_benchmark, driver, lap)"
    ).selectExpr(*PAIR_KEY, "is_benchmark", "driver", f"{_choice('lap')} AS choice")


def choose_laps(pairs: DataFrame, laps: DataFrame) -> MeasuredRows:
    """Materialize the timed laps that the pairs reference, once per ``choice``, for later steps."""
    return materialize_with_metric(
        select_laps(laps.select(*LAP_INTERVAL_COLUMNS), _explode_lap_requests(pairs))
    )


def resolve_pairs(pairs: DataFrame, selected_laps: MeasuredRows) -> DataFrame:
    """Look up the lap for each side of each pair. Lap columns are null if no timed lap matches."""
    return lookup_join(
        _explode_lap_requests(pairs),
        selected_laps,
        _CHOSEN_LAP_KEY,
        ["pair_id"],
        "left",
    ).select(*PAIR_KEY, "is_benchmark", "driver", "choice", "lap_number", "lap_time_ms")


def compare_laps(
    pairs: DataFrame, selected_laps: DataFrame, car_samples: DataFrame
) -> DataFrame:
    """Return ``delta_s`` and the benchmark's ``time_ms``, ``distance`` and ``speed`` for each pair.

    A positive delta means the comparison lap is behind. Laps are aligned by the fraction of their
    own length covered, because integrating speed never gives two laps exactly the same length. The
    trace for each of the ``selected_laps`` is computed once, and the benchmark is joined last to
    avoid shuffling its arrays for every pair. A pair is dropped unless both cars moved.
    """
    traces = written(lap_traces(selected_laps, car_samples)).filter(
        "element_at(distance, -1) > 0"
    )
    sides = ("comp", "ref")
    joined = pairs = pairs.selectExpr(
        "*", *(f"{_choice(f'{s}_lap')} AS {s}_choice" for s in sides)
    )
    for side in sides:
        join_keys = ["session_id", f"{side}_driver", f"{side}_choice"]
        lap_struct = struct("lap_time_ms", "time_ms", "distance", "speed")
        side_traces = traces.select(*_CHOSEN_LAP_KEY, lap_struct).toDF(*join_keys, side)
        joined = skew_join(
            joined,
            side_traces,
            join_keys,
            ["pair_id"],
            weight=_SAMPLES_PER_LAP,
            counted_in=pairs,
        )
    return joined.select(
        *PAIR_KEY,
        "ref.time_ms",
        "ref.distance",
        "ref.speed",
        time_delta_seconds("comp", "ref").alias("delta_s"),
        expr("(comp.lap_time_ms - ref.lap_time_ms) / 1000 AS lap_gap_s"),
    )


def delta_time_trace(comparisons: DataFrame) -> DataFrame:
    """Explode the deltas from :func:`compare_laps` into one row per benchmark sample."""
    return explode_traces(comparisons.drop("speed"))


def _with_segment_bounds(comparisons: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add n ``corners`` and their n + 1 segment ``bounds``, split midway between corners."""
    midpoints_expr = """transform(slice(corners, 2, size(corners) - 1),
        (c, i) -> (corners[i].distance + c.distance) / 2)"""
    bounds_expr = (
        f"concat(array(distance[0]), {midpoints_expr}, array(element_at(distance, -1)))"
    )
    return _with_corners(comparisons, sessions, ["pair_id"]).selectExpr(
        "*", f"{bounds_expr} AS bounds"
    )


def corner_segments(comparisons: DataFrame, sessions: DataFrame) -> DataFrame:
    """Split each compared pair's benchmark lap into one segment per corner."""
    segment_columns = ("bounds[i] AS start_distance", "bounds[i + 1] AS end_distance")
    with_bounds = _with_segment_bounds(
        comparisons.select(*PAIR_KEY, "distance"), sessions
    )
    return _explode_corners(with_bounds, *PAIR_KEY, *_CORNER_COLUMNS, *segment_columns)


def corner_time_loss(
    comparisons: DataFrame, sessions: DataFrame, speeds: bool = False
) -> DataFrame:
    """Compute the comparison lap's time loss in each corner segment, and the running total.

    If ``speeds`` is true, also add ``corner_speed``, the benchmark's speed at the corner.
    """
    interpolated_columns = {
        "behind": interpolate_series("distance", "delta_s", "bounds")
    }
    if speeds:
        interpolated_columns["speed"] = interpolate_series(
            "distance", "speed", "corners.distance"
        )
    return _explode_corners(
        _with_segment_bounds(comparisons, sessions).withColumns(interpolated_columns),
        *PAIR_KEY,
        *_CORNER_COLUMNS,
        "behind[i + 1] - behind[i] AS time_lost_s",
        "behind[i + 1] - behind[0] AS cumulative_s",
        *(["speed[i] AS corner_speed"] if speeds else []),
    )


def corner_loss_ranking(
    losses: DataFrame, num_worst: int = 5, num_best: int = 2
) -> DataFrame:
    """Return each pair's worst and best corners, regardless of the loss's sign, and its net loss."""
    partition_clause = f"PARTITION BY {', '.join(PAIR_KEY)}"
    ranked = losses.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {_ROUNDED_TIME_LOSS} DESC, corner_order) AS from_worst",
        f"row_number() OVER ({partition_clause} ORDER BY {_ROUNDED_TIME_LOSS}, corner_order) AS from_best",
        f"sum(time_lost_s) OVER ({partition_clause}) AS net_loss_s",
    )
    return ranked.selectExpr(
        "pair_id",
        "stack(2, 'worst', from_worst, 'best', from_best) AS (side, rank)",
        "corner_order",
        "corner",
        "time_lost_s",
        "net_loss_s",
    ).filter(f"rank <= IF(side = 'worst', {num_worst}, {num_best})")


def uncomparable_pairs(
    pairs: DataFrame,
    selected_laps: MeasuredRows,
    comparisons: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return the pairs whose corner losses cannot be computed, each with a ``reason``."""
    unmatched_laps = resolve_pairs(pairs, selected_laps).filter("lap_number IS NULL")
    sessions_with_corners = session_corners(sessions).selectExpr(
        "session_id", "true AS has_corners"
    )
    reason_expr = """CASE WHEN lacks_lap THEN 'no_such_lap'
                     WHEN compared IS NULL THEN 'no_telemetry'
                     WHEN has_corners IS NULL THEN 'no_corners' END"""
    return (
        lookup_join(
            pairs,
            measure_lookup(sessions_with_corners),
            SESSION_KEY,
            ["pair_id"],
            "left",
        )
        .join(
            unmatched_laps.selectExpr(*PAIR_KEY, "true AS lacks_lap").distinct(),
            PAIR_KEY,
            "left",
        )
        .join(comparisons.selectExpr(*PAIR_KEY, "true AS compared"), PAIR_KEY, "left")
        .selectExpr(*pairs.columns, f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def to_fastest_lap_pairs(pairs: DataFrame) -> DataFrame:
    """Add null lap numbers to driver pairs, which selects each driver's fastest lap."""
    return pairs.selectExpr("*", "int(NULL) AS ref_lap", "int(NULL) AS comp_lap")


def compare_to_session_fastest(laps: DataFrame, car_samples: DataFrame) -> DataFrame:
    """Compare each driver's fastest lap with the session's fastest. ``pair_id`` is the driver."""
    fastest_laps = personal_best_laps(
        filter_laps_with_telemetry(laps, car_samples, SESSION_KEY)
    )
    selected_laps = written(fastest_laps.withColumn("choice", lit(FASTEST)))
    fastest_driver = expr("min(struct(lap_time_ms, driver)).driver AS ref_driver")
    pairs = (
        with_group_aggregates(selected_laps, SESSION_KEY, ["driver"], fastest_driver)
        .filter("driver <> ref_driver")
        .selectExpr(
            "driver AS pair_id", "session_id", "ref_driver", "driver AS comp_driver"
        )
    )
    return compare_laps(to_fastest_lap_pairs(pairs), selected_laps, car_samples)


def field_corner_losses(
    sessions: DataFrame, laps: DataFrame, car_samples: DataFrame
) -> DataFrame:
    """Aggregate the other drivers' time loss to the fastest lap by session and corner."""
    losses = corner_time_loss(compare_to_session_fastest(laps, car_samples), sessions)
    group_keys = ["session_id", "corner_order", "corner"]
    return aggregate_with_median(
        written(losses.select(*group_keys, "pair_id", "time_lost_s")),
        group_keys,
        "time_lost_s",
        "median_loss_s",
        expr("count(*) AS drivers"),
        expr("avg(time_lost_s) AS mean_loss_s"),
        expr("max(time_lost_s) AS max_loss_s"),
        expr(f"min(struct(0 - {_ROUNDED_TIME_LOSS}, pair_id)).pair_id AS worst_driver"),
    ).select(
        *group_keys,
        "drivers",
        "mean_loss_s",
        "median_loss_s",
        "max_loss_s",
        "worst_driver",
    )

"""Find the fastest driver in each mini-sector and build the track dominance map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.numbers import rotate_point
from chicane.operators.laps import CAR_KEY
from chicane.operators.positions import add_positions
from chicane.operators.skew import skew_semi_join
from chicane.operators.telemetry import LAP_INTERVAL_COLUMNS, lap_traces, explode_traces

MINISECTOR_COUNT = 25
MINISECTOR_KEY = ["session_id", "minisector"]


def minisector_traces(
    ranked_laps: DataFrame, car_samples: DataFrame, num_sectors: int = MINISECTOR_COUNT
) -> DataFrame:
    """Build lap traces, binning samples into ``num_sectors`` equal parts of the longest lap.

    ``ranked_laps`` holds a few laps per session with a ``rank``, such as the output of
    ``fastest_drivers``. Each window partition holds only those laps, regardless of session size.
    """
    track_length_expr = "max(element_at(distance, -1)) OVER (PARTITION BY session_id)"
    minisector_expr = f"transform(distance, d -> least(int({num_sectors} * d / track_length), {num_sectors - 1}))"
    return (
        lap_traces(ranked_laps.select(*LAP_INTERVAL_COLUMNS, "rank"), car_samples)
        .selectExpr("*", f"{track_length_expr} AS track_length")
        .filter("track_length > 0")
        .selectExpr(
            *LAP_INTERVAL_COLUMNS,
            "rank",
            "time_ms",
            "speed",
            f"{minisector_expr} AS minisector",
        )
    )


def minisector_dominance(traces: DataFrame) -> DataFrame:
    """Find the driver with the highest mean speed in each mini-sector of ``minisector_traces``."""
    return (
        explode_traces(traces.select(*CAR_KEY, "minisector", "speed"))
        .groupBy(*MINISECTOR_KEY, "driver")
        .agg(expr("avg(speed) AS speed"))
        .groupBy(*MINISECTOR_KEY)
        .agg(
            expr(
                "min_by(driver, struct(0 - round(speed, 9), driver)) AS fastest_driver"
            ),
            expr("max(speed) AS mean_speed"),
            expr("count(*) AS drivers"),
        )
    )


def track_dominance_map(
    traces: DataFrame, sessions: DataFrame, position_samples: DataFrame
) -> DataFrame:
    """Return the top-ranked lap as rotated line segments, each with its mini-sector's fastest driver.

    ``traces`` is the output of ``minisector_traces``. It is read several times, so it should be
    materialized or checkpointed.
    """
    reference_laps = traces.filter("rank = 1")
    reference_positions = skew_semi_join(
        position_samples, reference_laps, CAR_KEY, ["session_time_ms"]
    )
    coordinates = [
        axis
        for i in ("i", "i + 1")
        for axis in rotate_point(f"x[{i}]", f"y[{i}]", "rotation_deg")
    ]
    coordinate_names = ["x_start", "y_start", "x_end", "y_end"]
    return (
        add_positions(reference_laps, reference_laps, reference_positions)
        .join(sessions.select("session_id", "rotation_deg"), "session_id", "left")
        .selectExpr(
            "*", "posexplode(slice(minisector, 1, size(minisector) - 1)) AS (i, part)"
        )
        .select(
            "session_id",
            expr("i + 1 AS segment"),
            expr("part AS minisector"),
            *(
                column.alias(name)
                for column, name in zip(coordinates, coordinate_names)
            ),
        )
        .join(minisector_dominance(traces), MINISECTOR_KEY)
        .select(
            "session_id", "segment", "minisector", "fastest_driver", *coordinate_names
        )
    )

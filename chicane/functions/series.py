"""Cumulative sums and interpolation over array columns, such as the samples of one lap.

Spark has no array built-ins for either, and window functions would sort every sample at each step.
These are the only Python UDFs in the racing jobs. They are vectorised over Arrow batches.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DOUBLE_ARRAY = ArrayType(DoubleType())


def _rows(lists: pa.Array) -> list[np.ndarray]:
    """Split an Arrow list array into per-row views of one float array. Null lists become empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0)).tolist()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array, converting NaN to null. The inverse of :func:`_rows`."""
    offsets = np.cumsum([0, *map(len, rows)])
    values = pa.array(np.concatenate([[], *rows]), from_pandas=True)
    return pa.ListArray.from_arrays(offsets, values)


def _interpolate_row(xs: np.ndarray, ys: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.interp(at, xs, ys) if len(xs) else np.full(len(at), np.nan)


def _cumulative_distance(time_ms: pa.Array, speed: pa.Array) -> pa.Array:
    laps = zip(_rows(time_ms), _rows(speed))
    return _to_list_array(
        [np.cumsum(kmh * np.diff(ms, prepend=0)) / 3600 for ms, kmh in laps]
    )


def _interpolate(xs: pa.Array, ys: pa.Array, at: pa.Array) -> pa.Array:
    return _to_list_array(list(map(_interpolate_row, _rows(xs), _rows(ys), _rows(at))))


def _time_delta_seconds(
    distance: pa.Array,
    time_ms: pa.Array,
    benchmark_distance: pa.Array,
    benchmark_ms: pa.Array,
) -> pa.Array:
    lap_pairs = zip(*map(_rows, (distance, time_ms, benchmark_distance, benchmark_ms)))
    return _to_list_array(
        [
            (_interpolate_row(dist / dist[-1], ms, ref_dist / ref_dist[-1]) - ref_ms)
            / 1000
            for dist, ms, ref_dist, ref_ms in lap_pairs
        ]
    )


def cumulative_distance(time_ms: Column | str, speed: Column | str) -> Column:
    """Return the cumulative distance in metres at each sample, starting from time 0.

    Each speed, in km/h, applies to the interval since the previous sample.
    """
    return arrow_udf(_cumulative_distance, _DOUBLE_ARRAY)(time_ms, speed)


def interpolate_series(xs: Column | str, ys: Column | str, at: Column | str) -> Column:
    """Linearly interpolate ``(xs, ys)`` at each value in ``at``; ``xs`` must be non-decreasing.

    Interpolation uses the last point at or below the value and the first above it, so a duplicate
    ``x``, such as from a stationary car, resolves to its last point. Out-of-range values are
    clamped to the endpoints, and an empty series returns nulls.
    """
    return arrow_udf(_interpolate, _DOUBLE_ARRAY)(xs, ys, at)


def time_delta_seconds(lap: str, benchmark: str) -> Column:
    """Return the lap's time delta in seconds at each benchmark sample; positive means slower.

    The laps are aligned on normalised distance. Both are structs of ``distance`` and ``time_ms``
    arrays, and must end at a distance above 0.
    """
    field_paths = [
        f"{struct}.{field}"
        for struct in (lap, benchmark)
        for field in ("distance", "time_ms")
    ]
    return arrow_udf(_time_delta_seconds, _DOUBLE_ARRAY)(*field_paths)

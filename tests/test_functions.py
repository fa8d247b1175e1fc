from __future__ import annotations

import datetime
import hashlib

import pytest
from pyspark.sql.functions import array, lit

from chicane.functions import numbers, parsing, racing, series
from chicane.functions.keys import surrogate_key


def evaluate_on_values(spark, column, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return dict(df.select("v", column).collect())


def evaluate_scalar(spark, column):
    return spark.range(1).select(column).first()[0]


def test_parse_integer(spark):
    expected = {"07": 7, " +3 ": 3, "-1": -1, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["12.0", "PL", "", "1\n", "\t1", "1 2", "٣", str(2**63), None]
    )
    assert evaluate_on_values(spark, parsing.parse_integer("v"), expected) == expected


def test_parse_decimal(spark):
    expected = {"3": 3.0, " -3.5 ": -3.5, ".5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["nan", "inf", "1,5", "1e3", "1d", "1.2.3", ".", "-", "9" * 400]
    )
    assert evaluate_on_values(spark, parsing.parse_decimal("v"), expected) == expected


def test_parse_date(spark):
    expected = {"2020-02-29": datetime.date(2020, 2, 29)}
    expected |= dict.fromkeys(
        ["2021-02-29", "2021-1-1", "2021", "2021-01-01T00", "0000-01-01"]
    )
    assert evaluate_on_values(spark, parsing.parse_date("v"), expected) == expected


def test_parse_duration_seconds(spark):
    expected = {"1:29.179": 89.179, " 59.812 ": 59.812, " 10:5": 605.0}
    expected |= dict.fromkeys(["", "no time", "-1.0", "1:2:3", ":5", "1:", "1.5:2"])
    assert (
        evaluate_on_values(spark, parsing.parse_duration_seconds("v"), expected)
        == expected
    )


def test_surrogate_key_hashes_values_with_null_placeholder(spark):
    key = evaluate_scalar(spark, surrogate_key("2026", "NULL", "'zoë'"))
    assert key == hashlib.md5("2026-_null_-zoë".encode()).hexdigest()


def test_era_boundaries(spark):
    early, turbo, modern, hybrid = racing.ERAS
    expected = {
        1900: early,
        1979: early,
        1980: turbo,
        1999: turbo,
        2000: modern,
        2013: modern,
    }
    expected |= {2014: hybrid, None: None}
    assert evaluate_on_values(spark, racing.era_of("v"), expected, "int") == expected


def test_rounded_ratio_rounds_half_up(spark):
    assert evaluate_scalar(spark, numbers.rounded_ratio("57L", "800L", 4)) == 0.0713


def test_gap_and_lap_time_formatting(spark):
    gaps = {0: "POLE", 257: "+0.257s", 61_005: "+61.005s"}
    assert (
        evaluate_on_values(spark, racing.gap_label("v", "POLE", "s"), gaps, "long")
        == gaps
    )
    lap_times = {80_122: "1:20.122", 58_040: "0:58.040"}
    assert (
        evaluate_on_values(spark, racing.format_lap_time("v"), lap_times, "long")
        == lap_times
    )


def test_rotate_point_by_90_degrees(spark):
    assert evaluate_scalar(
        spark, array(*numbers.rotate_point("1", "0", "90D"))
    ) == pytest.approx([0, 1])


@pytest.mark.parametrize(
    ("xs", "ys", "at", "expected"),
    [
        ([0, 10], [0, 1], [-5, 5, 10, 20], [0, 0.5, 1, 1]),
        (
            [0, 0, 4, 4, 8, 8],
            [1, 2, 3, 4, 5, 6],
            [-1, 0, 2, 4, 6, 8],
            [1, 2, 2.5, 4, 4.5, 6],
        ),
        ([3, 3], [7, 9], [2, 3, 4], [7, 9, 9]),
        ([3], [7], [2, 3, 4], [7, 7, 7]),
        ([], [], [1], [None]),
        (None, None, [1, 2], [None, None]),
    ],
)
def test_interpolation(spark, xs, ys, at, expected):
    df = spark.createDataFrame(
        [(xs, ys, at)], "xs array<long>, ys array<long>, at array<long>"
    )
    assert df.select(series.interpolate_series("xs", "ys", "at")).first()[0] == expected


def test_cumulative_distance_is_measured_from_lap_start(spark):
    distance = series.cumulative_distance(
        lit([500, 1500, 2000]), lit([180.0, 180.0, 0.0])
    )
    assert evaluate_scalar(spark, distance) == [25, 75, 75]

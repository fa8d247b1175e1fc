from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from chicane.operators import classification, laps, pace, qualifying, tyres
from tests.builders import session_result_row, make_df, lap, collect_sorted, session


def test_107_percent_cutoff_is_exclusive_per_session_and_per_driver(spark):
    lap_rows = [
        lap("A", 1, 100_000),
        lap("A", 2, 106_999),
        lap("A", 3, 107_000),
        lap("A", 4, None),
    ]
    laps_df = make_df(spark, "laps", [*lap_rows, *lap_rows, lap("B", 1, 120_000)])
    assert collect_sorted(laps.quick_laps(laps_df), "driver", "lap_number") == [
        ("A", 1),
        ("A", 2),
    ]
    assert collect_sorted(laps.quick_laps(laps_df, "driver"), "driver") == [
        ("A",),
        ("A",),
        ("B",),
    ]


def test_selects_laps_by_number_or_fastest_time_with_earliest_lap_as_tiebreak(spark):
    laps_df = make_df(
        spark, "laps", [lap("A", n, t) for n, t in enumerate([None, 91, 90, 90])]
    )
    choice_rows = [(1, "A", choice) for choice in ("fastest", "fastest", "3", "0", "9")]
    choices_df = spark.createDataFrame(
        choice_rows, "session_id long, driver string, choice string"
    )
    selected_df = laps.select_laps(laps_df, choices_df)
    assert collect_sorted(selected_df, "choice", "lap_number") == [
        ("3", 3),
        ("fastest", 2),
    ]


def test_fastest_drivers_excludes_slow_third_driver(spark):
    laps_df = make_df(
        spark, "laps", [lap("B", 1, 100), lap("A", 1, 100), lap("C", 1, 107)]
    )
    assert collect_sorted(laps.fastest_drivers(laps_df), "rank", "driver") == [
        (1, "A"),
        (2, "B"),
    ]


def test_pit_lane_start_counts_as_grid_position_zero(spark):
    result_rows = [
        session_result_row("A", 5, grid="0"),
        session_result_row("B", 1, grid="PL"),
    ]
    results = make_df(spark, "session_results", result_rows)
    assert collect_sorted(
        classification.positions_gained(results), "gained", "movement"
    ) == [(-5, "lost")]


def test_pole_is_fastest_lap_among_drivers_with_a_result(spark):
    best_laps = [
        lap("A", 1, 80_379, sector1_ms=20_000),
        lap("B", 1, 80_122, sector1_ms=20_042),
    ]
    input_dfs = (
        make_df(spark, "race_sessions", [session(1, "Q")]),
        make_df(
            spark,
            "session_results",
            [
                session_result_row("A", 1),
                session_result_row("B", 2),
                session_result_row("C", 3),
            ],
        ),
        make_df(
            spark,
            "laps",
            [*best_laps, lap("B", 2, 90_000, sector1_ms=1), lap("X", 1, 70_000)],
        ),
    )
    assert collect_sorted(
        qualifying.qualifying_gaps(*input_dfs), "driver", "gap_label", "pole_time"
    ) == [
        ("A", "+0.257s", "1:20.122"),
        ("B", "POLE", "1:20.122"),
    ]
    sectors = qualifying.sector_gaps(*input_dfs)
    assert collect_sorted(sectors, "driver", "gap_label") == [
        ("A", "BEST"),
        ("B", "+0.042"),
    ]


def test_box_plot_whiskers_exclude_outliers(spark):
    lap_rows = [
        lap("A", n, t) for n, t in enumerate([90_000, 90_500, 91_000, 91_500, 96_000])
    ]
    laps_df = make_df(
        spark, "laps", [*lap_rows, lap("B", 1, 90_000), lap("B", 2, 90_000)]
    )
    drivers = classification.rank_named_drivers(
        make_df(spark, "race_sessions", [session(1)]), ["A", "B"]
    )
    box_plot_stats = pace.race_pace_distribution(laps_df, drivers)
    assert collect_sorted(box_plot_stats) == [
        (1, "A", 1, 5, 90.0, 90.5, 91.0, 91.5, 91.5)
    ]


def test_degradation_requires_eight_laps_and_two_distinct_tyre_ages(spark):
    ages_by_compound = {"SOFT": range(1, 9), "MEDIUM": range(1, 8), "HARD": [3] * 8}
    lap_rows = [
        lap(compound, n, 90_000 + 50 * age, compound=compound, tyre_life=age)
        for compound, ages in ages_by_compound.items()
        for n, age in enumerate(ages)
    ]
    fits = tyres.degradation_lines(make_df(spark, "laps", lap_rows))
    assert collect_sorted(tyres.tyre_degradation(fits)) == [
        (1, "HARD", 8, None, None),
        (1, "SOFT", 8, 0.05, 90.0),
    ]
    curve = collect_sorted(
        tyres.tyre_degradation_curve(fits, 3), "tyre_age", "round(fitted_lap_s, 6)"
    )
    assert curve == [(1, 90.05), (4.5, 90.225), (8, 90.4)]


def test_fuel_correction_matches_least_squares_with_per_car_intercepts(spark):
    rng, lap_rows = Random(1), []
    for session_id, driver, compound in product((1, 2), "AB", ("SOFT", "HARD")):
        base_ms = rng.randrange(90_000, 91_000)
        first_lap = 1 if compound == "SOFT" else 21
        for n in range(12):
            age = n % 7 if compound == "SOFT" else n
            time_ms = base_ms + 80 * age - 30 * (first_lap + n) + rng.randrange(40)
            lap_fields = {
                "session_id": session_id,
                "compound": compound,
                "tyre_life": age,
            }
            lap_rows.append(lap(driver, first_lap + n, time_ms, **lap_fields))
    sessions = make_df(spark, "race_sessions", [session(1), session(2)])
    fits = tyres.fuel_corrected_degradation(
        sessions, make_df(spark, "laps", lap_rows * 2)
    ).collect()

    assert len(fits) == 2
    for fit in fits:
        compound_laps = [row for row in lap_rows if row["compound"] == fit.compound]
        design_matrix = np.array(
            [
                [r["tyre_life"], r["lap_number"]]
                + [
                    (r["session_id"], r["driver"]) == car
                    for car in product((1, 2), "AB")
                ]
                for r in compound_laps
            ]
        )
        lap_times_s = np.array([row["lap_time_ms"] / 1000 for row in compound_laps])
        coefficients = np.linalg.lstsq(design_matrix, lap_times_s)[0]
        assert fit.rmse_s == pytest.approx(
            np.sqrt(np.mean((design_matrix @ coefficients - lap_times_s) ** 2))
        )
        expected = (
            pytest.approx(tuple(coefficients[:2]))
            if fit.compound == "SOFT"
            else (None, None)
        )
        assert (fit.wear_s_per_lap, fit.fuel_s_per_lap) == expected

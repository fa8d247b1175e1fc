from __future__ import annotations

from collections import Counter
from itertools import product
from unittest.mock import Mock

import pytest

from chicane.cli import main
from chicane.operators import corners
from chicane.operators.positions import lap_telemetry
from chicane.queries import telemetry
from chicane.sources.store import TableStore
from chicane.sources.tables import read_tables
from tests.builders import (
    session_result_row,
    make_df,
    lap,
    collect_sorted,
    sample,
    session,
)


def build_lap_telemetry(spark, laps, samples, position_samples=()):
    tables = {
        "laps": laps,
        "car_samples": samples,
        "position_samples": list(position_samples),
    }
    return lap_telemetry(*(make_df(spark, name, rows) for name, rows in tables.items()))


@pytest.fixture
def duel(folder):
    """A drives 1,000 m in 10 s and B in 20 s, both at a steady speed. C has no telemetry."""
    corners = [
        {"number": n, "distance": d} for n, d in ((3, 900.0), (1, 100.0), (2, 500.0))
    ]
    return folder(
        race_sessions=[session(1, corners=corners, rotation_deg=90.0), session(2, "Q")],
        session_results=[
            session_result_row("C", 1),
            session_result_row("A", 2),
            session_result_row("B", 3),
        ],
        laps=[
            lap(d, 1, ms, lap_start_ms=0)
            for d, ms in zip("ABC", (10_001, 20_001, 30_000))
        ],
        car_samples=[sample("A", 1000 * n, 360.0) for n in range(11)]
        + [sample("B", 2500 * n, 180.0) for n in range(9)],
        position_samples=[
            sample("B", 0, x=0.0, y=0.0),
            sample("B", 20_000, x=80.0, y=0.0),
        ],
    )


def test_lap_interval_includes_start_and_excludes_end(spark):
    laps = [
        lap("A", n, 2000, lap_start_ms=start)
        for n, start in ((1, 0), (2, 2000), (3, None))
    ]
    samples = [sample("A", time_ms, 180.0) for time_ms in (-1, 0, 1000, 2000, 4000)]
    samples += [
        sample("A", 500 + n, speed)
        for n, speed in enumerate((None, -1.0, float("nan")))
    ]
    telemetry_df = build_lap_telemetry(spark, laps * 2, samples * 2)
    assert collect_sorted(telemetry_df, "lap_number", "time_ms", "distance", "x") == [
        (1, 0, 0, None),
        (1, 1000, 50, None),
        (2, 0, 0, None),
    ]


def test_overlapping_and_extremely_long_laps_share_samples(spark):
    laps = [lap("A", 1, 2**63 - 1, lap_start_ms=5), lap("A", 2, 10, lap_start_ms=0)]
    samples = [sample("A", time_ms, 0.0) for time_ms in (7, 10**15)]
    positions = [
        sample("A", time_ms, x=float(time_ms), y=0.0) for time_ms in (0, 2 * 10**15)
    ]
    rows = collect_sorted(
        build_lap_telemetry(spark, laps, samples, positions),
        "lap_number",
        "time_ms",
        "x",
    )
    assert rows == [(1, 2, 7), (1, 10**15 - 5, 10**15), (2, 7, 7)]


def test_positions_are_interpolated_across_long_gaps_and_clamped_at_boundaries(spark):
    hour_ms = 3_600_000
    laps = [lap("A", n, 60_000, lap_start_ms=n * hour_ms) for n in (0, 2, 9)]
    samples = [sample("A", n * hour_ms, 100.0) for n in (0, 2, 9)]
    x_by_hour = {1: 10.0, 3: float("nan"), 5: 50.0}
    positions = [sample("A", n * hour_ms, x=x, y=1.0) for n, x in x_by_hour.items()]
    telemetry_df = build_lap_telemetry(spark, laps, samples, positions)
    assert collect_sorted(telemetry_df, "lap_number", "x") == [
        (0, 10),
        (2, 20),
        (9, 50),
    ]


def test_corner_speeds_are_interpolated_by_distance(spark, duel):
    speeds_df = telemetry.speed_at_corners(spark, duel).filter("driver = 'B'")
    assert collect_sorted(speeds_df, "corner_order", "speed", "elapsed_s") == [
        (1, 180, 2),
        (2, 180, 10),
        (3, 180, 18),
    ]


def test_corner_report_attributes_gap_to_corners_and_records_failure_reasons(
    spark, duel, tmp_path, monkeypatch
):
    monkeypatch.setattr(corners, "select_laps", Mock(wraps=corners.select_laps))
    pairs = "1:A:fastest:B:1,1:B:1:B:fastest,1:A:1:B:7,1:A:1:C:1"
    arguments = ["--data", duel, "--out", str(tmp_path), "--pairs", pairs]
    assert main(["corner-report", *arguments], spark) == 0
    store = TableStore(spark, str(tmp_path))
    losses_df = store.read("corner_time_loss")
    time_exprs = ("round(time_lost_s, 9)", "round(cumulative_s, 9)")
    assert collect_sorted(losses_df, "pair_id", "corner", *time_exprs) == [
        (1, "T1", 3, 3),
        (1, "T2", 4, 7),
        (1, "T3", 3, 10),
        *((2, corner, 0, 0) for corner in ("T1", "T2", "T3")),
    ]
    worst_df = store.read("corner_loss_ranking").filter(
        "pair_id = 1 AND side = 'worst'"
    )
    assert collect_sorted(worst_df, "rank", "corner") == [
        (1, "T2"),
        (2, "T1"),
        (3, "T3"),
    ]
    failures = collect_sorted(store.read("uncomparable_pairs"), "pair_id", "reason")
    assert failures == [(3, "no_such_lap"), (4, "no_telemetry")]
    corners.select_laps.assert_called_once()


def test_telemetry_comparison_keeps_only_laps_with_samples(spark, duel):
    comparison_df = telemetry.telemetry_comparison(spark, duel)
    assert set(collect_sorted(comparison_df, "slot", "driver", "lap_gap_s")) == {
        (2, "A", 19.999)
    }


@pytest.mark.parametrize("command", ["race-report", "weekend-report"])
def test_reports_compare_requested_drivers(spark, duel, tmp_path, command):
    options = ["--events", "2026:1", "--drivers", "B,A"]
    assert main([command, "--data", duel, "--out", str(tmp_path), *options], spark) == 0
    comparison_df = TableStore(spark, str(tmp_path)).read("telemetry_comparison")
    assert set(collect_sorted(comparison_df, "slot", "driver", "lap_gap_s")) == {
        (1, "B", 10),
        (2, "A", 10),
    }


def test_track_map_uses_positions_of_first_requested_driver(spark, duel, tmp_path):
    options = ["--sessions", "1", "--drivers", "B,A"]
    assert (
        main(
            ["session-report", "--data", duel, "--out", str(tmp_path), *options], spark
        )
        == 0
    )
    store = TableStore(spark, str(tmp_path))
    fastest_drivers = dict(
        collect_sorted(
            store.read("minisector_dominance"), "minisector", "fastest_driver"
        )
    )
    assert (max(fastest_drivers), fastest_drivers[0], fastest_drivers[3]) == (
        24,
        "A",
        "B",
    )
    segments = collect_sorted(
        store.read("track_dominance_map"), "segment", "round(x_end, 9)", "y_end"
    )
    assert segments == [(n, 0, 10 * n) for n in range(1, 9)]


def test_reports_apply_thresholds_from_cli_options(spark, folder, tmp_path):
    lap_fields = {"compound": "SOFT", "stint": 1, "sector1_ms": 3000}
    laps = [
        lap(
            driver,
            n,
            10_000 + gap_ms,
            session_id=s,
            lap_start_ms=20_000 * n,
            tyre_life=n,
            **lap_fields,
        )
        for s, n in product((1, 2), (1, 2, 3))
        for gap_ms, driver in enumerate("ABC")
    ]
    data_dir = folder(
        race_sessions=[session(1), session(2, "Q", round=1)],
        session_results=[
            session_result_row(d, n, s) for n, d in enumerate("ABC", 1) for s in (1, 2)
        ],
        laps=laps,
        car_samples=[sample("A", 20_000 + 1000 * n, 100.0) for n in range(10)],
    )

    def run_report(command, *options):
        assert (
            main([command, "--data", data_dir, "--out", str(tmp_path), *options], spark)
            == 0
        )

    def read_distinct(table, column):
        return {
            value
            for (value,) in collect_sorted(
                TableStore(spark, str(tmp_path)).read(table), column
            )
        }

    run_report("race-report", "--chart-drivers", "C", "--top", "2")
    assert read_distinct("lap_time_evolution", "driver") == {"C"}
    assert read_distinct("tyre_strategy", "driver") == {"A", "B"}
    run_report("weekend-report", "--chart-top", "2", "--top", "1")
    assert read_distinct("lap_time_evolution", "driver") == {"A", "B"}
    assert read_distinct("sector_gaps", "driver") == {"A"}
    run_report("session-report", "--min-laps", "10", "--minisectors", "3", "--top", "1")
    assert read_distinct("minisector_dominance", "minisector") == {0, 1, 2}
    assert read_distinct("race_pace_distribution", "driver") == {"A"}
    assert read_distinct("tyre_degradation", "laps") == set()


def test_shared_benchmark_lap_does_not_skew_partitions(spark, duel, crowded, shuffled):
    pair_fields = {"session_id": 1, "ref_driver": "A", "comp_driver": "B"}
    pairs_df = make_df(
        spark, "lap_pairs", [{"pair_id": n, **pair_fields} for n in range(60)]
    )
    laps_df, samples_df = read_tables(spark, duel, "laps", "car_samples")
    selected_laps = corners.choose_laps(pairs_df, laps_df)
    benchmarks_df = corners.resolve_pairs(pairs_df, selected_laps).filter(
        "is_benchmark"
    )
    for df in (
        benchmarks_df,
        corners.compare_laps(pairs_df, selected_laps.rows, samples_df),
    ):
        partition_sizes = Counter(collect_sorted(df, "spark_partition_id()"))
        assert partition_sizes.total() == 60 and max(partition_sizes.values()) <= 20


def test_teammate_report_classifies_corners_and_records_failure_reasons(
    spark, folder, tmp_path
):
    teams = dict(
        zip("ABCDEFGHI", ["Red"] * 2 + ["Mixed"] * 2 + ["Unseen"] * 2 + ["Trio"] * 3)
    )
    tyres = dict.fromkeys(teams, "SOFT") | {"D": "HARD"}
    data_dir = folder(
        race_sessions=[session(1, corners=[{"number": 1, "distance": 500.0}])],
        session_results=[
            session_result_row(driver, 1, team=team) for driver, team in teams.items()
        ],
        laps=[
            lap(d, 1, 20_001, lap_start_ms=0, compound=tyre)
            for d, tyre in tyres.items()
        ],
        car_samples=[sample("A", 1000 * n, 360.0) for n in range(11)]
        + [sample("B", 2500 * n, 180.0) for n in range(9)],
    )
    options = ["--years", "2026", "--low-speed-limit", "400"]
    assert (
        main(
            ["teammate-report", "--data", data_dir, "--out", str(tmp_path), *options],
            spark,
        )
        == 0
    )
    store = TableStore(spark, str(tmp_path))
    losses_df = store.read("teammate_corner_losses")
    assert collect_sorted(
        losses_df, "team", "corner_type", "round(time_lost_s, 9)"
    ) == [("Red", "low_speed", 10)]
    failures = collect_sorted(store.read("uncomparable_teammates"), "team", "reason")
    assert failures == [("Mixed", "different_tyres"), ("Unseen", "no_telemetry")]

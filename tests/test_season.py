from __future__ import annotations

from chicane.cli import main
from chicane.operators import season
from chicane.plans.seasons import build_season_datasets, export_points_tables
from chicane.queries.season import season_report
from chicane.sources import season_files
from chicane.sources.store import TableStore
from tests.builders import session_result_row, make_df, result, collect_sorted, session

# Synthetic names, each covering a different CSV quoting or escaping edge case.
SPECIAL_CHAR_STRINGS = ['a "b", c', "x\ny", "x\r\ny", "x\ry", "\n", " Ødé ", " "]
SPECIAL_CHAR_STRINGS += ["#1", "back\\", '\\"', '""', "\0"]


def build_season_dataset(spark, *results):
    sessions = make_df(spark, "race_sessions", [session(n) for n in (0, 1, 2, 10)])
    calendar = season.championship_sessions(sessions)
    return season.season_dataset(
        calendar, make_df(spark, "session_results", list(results))
    )


def test_missed_races_add_no_points_and_rounds_sort_numerically(spark):
    points = {("A", 0): "99", ("A", 1): "25", ("B", 2): "nan", ("A", 10): "18"}
    dataset = build_season_dataset(
        spark, *(session_result_row(d, 1, n, points=p) for (d, n), p in points.items())
    )
    wide_df = season.cumulative_points_wide(
        season.cumulative_points(dataset), 2026, ["A", "B"]
    )
    assert collect_sorted(wide_df, "round", "A", "B") == [
        (1, 25, 0),
        (2, 25, 0),
        (10, 43, 0),
    ]


def test_team_change_splits_standings_but_not_progression(spark):
    dataset = build_season_dataset(
        spark,
        session_result_row("A", 1, 1, points="10"),
        session_result_row("A", 1, 2, points="10", team="Blue"),
    )
    assert collect_sorted(season.driver_standings(dataset), "rank", "team") == [
        (1, "Blue"),
        (2, "Red"),
    ]
    progression = season.championship_progression(dataset)
    assert collect_sorted(progression, "team", "cumulative_points") == [
        ("Red", 10),
        ("Red", 20),
    ]


def test_floating_point_error_does_not_break_ties(spark):
    points = {("A", 1): "0.3", ("B", 1): "0.1", ("B", 2): "0.2"}
    dataset = build_season_dataset(
        spark, *(session_result_row(d, 1, n, points=p) for (d, n), p in points.items())
    )
    assert collect_sorted(season.driver_standings(dataset), "rank", "driver") == [
        (1, "A"),
        (2, "B"),
    ]


def test_teammate_battles_require_exactly_two_drivers_and_non_null_values(spark):
    dataset = build_season_dataset(
        spark,
        session_result_row("B", 1, 1, grid="1", points="12.5"),
        session_result_row("A", 2, 1, grid="0"),
        session_result_row("A", 3, 2, grid="4"),
        session_result_row("B", "NC", 2, grid="4"),
        session_result_row("A", 1, 10, grid="1", points="25"),
        *(session_result_row(driver, 5, 1, team="Trio") for driver in "XYZ"),
    )
    battles = season.teammate_battles(dataset)
    assert collect_sorted(battles) == [(2026, "Red", "B", "A", 1, 0, 0, 1, 12, 25)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [*SPECIAL_CHAR_STRINGS, "status", "", None]
    results = [
        session_result_row(f"D{n:02}", "1.5", full_name=t, status=t)
        for n, t in enumerate(names)
    ]
    season_files.save_datasets(
        build_season_dataset(spark, *results), str(tmp_path), "csv"
    )
    loaded_df = season_files.load_datasets(spark, str(tmp_path))
    assert collect_sorted(
        loaded_df, "driver", "full_name", "status", "position", "grid"
    ) == [
        (f"D{n:02}", text or None, text or None, 1.5, None)
        for n, text in enumerate(names)
    ]


def test_load_datasets_prefers_parquet_over_csv(spark, tmp_path):
    output_dir = str(tmp_path)
    csv_df = build_season_dataset(spark, session_result_row("CSV", 1))
    season_files.save_datasets(
        csv_df.union(csv_df.replace(2026, 2025, "year")), output_dir, "csv"
    )
    season_files.save_datasets(
        build_season_dataset(spark, session_result_row("PARQUET", 1)),
        output_dir,
        "parquet",
    )
    loaded_df = season_files.load_datasets(spark, output_dir)
    assert collect_sorted(loaded_df, "year", "driver") == [
        (2025, "CSV"),
        (2026, "PARQUET"),
    ]
    assert season_files.load_datasets(spark, output_dir, years=[1999]).count() == 0


def test_each_build_overwrites_only_its_own_dataset(spark, tmp_path):
    output_dir = str(tmp_path)
    sessions = make_df(
        spark, "race_sessions", [session(1), session(2, "S"), session(3, year=2027)]
    )
    results = make_df(
        spark,
        "session_results",
        [session_result_row("RACE", 1, 1), session_result_row("SPRINT", 1, 2)],
    )
    for session_type in "RSR":
        skipped_df = build_season_datasets(
            sessions, results, output_dir, session_types=[session_type]
        )
    assert collect_sorted(skipped_df, "year", "round") == [(2027, 3)]
    for file_format in season_files.FORMATS:
        assert season_files.list_saved_datasets(spark, output_dir, file_format) == {
            (2026, "R"),
            (2026, "S"),
        }
        saved_df = season_files.read_datasets(spark, output_dir, file_format)
        assert collect_sorted(saved_df, "session_type", "driver") == [
            ("R", "RACE"),
            ("S", "SPRINT"),
        ]


def test_season_report_reads_saved_datasets(spark, folder, tmp_path):
    data_dir = folder(
        race_sessions=[session(1)],
        session_results=[session_result_row("A", 1, points="25")],
    )
    assert (
        main(["season-dataset", "--data", data_dir, "--out", str(tmp_path)], spark) == 0
    )
    assert (
        main(["season-report", "--out", str(tmp_path), "--years", "2026"], spark) == 0
    )
    standings = TableStore(spark, str(tmp_path)).read("constructor_standings")
    assert collect_sorted(standings) == [(2026, "Red", 25.0, 1)]


def test_cli_and_query_agree_on_empty_team_name(spark, folder, tmp_path):
    results = [
        session_result_row("A", 1, points="25", team=""),
        session_result_row("B", 2, points="18"),
    ]
    data_dir = folder(race_sessions=[session(1)], session_results=results)
    assert (
        main(["season-report", "--data", data_dir, "--out", str(tmp_path)], spark) == 0
    )
    standings = (
        TableStore(spark, str(tmp_path)).read("driver_standings").filter("rank = 1")
    )
    leaders = collect_sorted(season_report(spark, data_dir), "leader", "leader_team")
    assert collect_sorted(standings, "driver", "team") == leaders == [("A", "")]


def test_export_pivots_each_driver_to_a_unique_column_and_replaces_old_tables(
    spark, folder, tmp_path
):
    drivers = sorted(["round", "ab", "AB", "ab_2", "a.b", "a b", "`", "", "zoë"])
    results = [
        session_result_row(driver, 1, points=str(n)) for n, driver in enumerate(drivers)
    ]
    store = TableStore(spark, str(tmp_path))
    exported_df = export_points_tables(build_season_dataset(spark, *results), store)
    assert collect_sorted(exported_df) == [
        (2026, 1, drivers, list(range(len(drivers))))
    ]

    data_dir = folder(
        race_sessions=[session(1), session(2, year=2025)],
        session_results=[
            session_result_row("A", 1, points="25"),
            session_result_row("B", 1, 2),
        ],
        raw_results=[result("ana", 3, number=7)],
    )
    filter_args = ["--years", "2026", "--matrix", "2000:1,7"]
    assert (
        main(
            ["wide-tables", "--data", data_dir, "--out", str(tmp_path), *filter_args],
            spark,
        )
        == 0
    )
    assert store.read("points_2026").columns == ["round", "A"] and not store.exists(
        "points_2025"
    )
    assert collect_sorted(store.read("results_2000"), "round_1", "round_7") == [
        (None, 3)
    ]

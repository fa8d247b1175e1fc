"""Test the warehouse jobs: which data they overwrite or preserve, failure handling and exit codes."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from chicane.cli import main
from chicane.plans import amendments, publish, raw_layer
from chicane.plans.incremental import summarise_fact_changes
from chicane.plans.models import MARTS, STAGING, STAR, Warehouse
from chicane.plans.raw_layer import Seasons
from chicane.plans.warehouse import QUALITY_REPORT_TABLE, ChecksFailed, profile_keys
from chicane.sources.store import TableStore
from chicane.sources.tables import read_table
from tests.builders import (
    valid_landings,
    entry,
    fact_landing,
    make_df,
    landing_row,
    lookup_landing,
    race,
    result,
    collect_sorted,
    write_input_tables,
)


def make_stores(spark, root):
    return publish.Stores(
        *(TableStore(spark, f"{root}/{n}") for n in ("raw", "star", "exports"))
    )


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def run(spark, command, root, *args):
    return main([command, "--store", str(root), "--target", "folders", *args], spark)


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    slow_stop = fact_landing(
        "pit_stops", 2024, 1, {"driverId": "bo", "duration": "900"}, digest="b"
    )
    write_input_tables(root, api_pages=[*valid_landings(), slow_stop])
    (root / "groups.csv").write_text("status,status_group\nEngine,Mechanical\n")
    input_args = [
        "--pages",
        f"{root}/api_pages.parquet",
        "--status-groups",
        f"{root}/groups.csv",
    ]
    assert run(spark, "rebuild", root, "--seasons", "2024:2025", *input_args) == 0
    return root


@pytest.fixture
def built(built_once, tmp_path):
    """Return a copy of a rebuilt store whose only data quality issue is one slow pit stop."""
    return shutil.copytree(built_once, tmp_path / "store")


def test_parse_season_ranges():
    assert Seasons.parse("2026") == (2026, 2026)
    assert Seasons.parse(":1999") == (1950, 1999)
    assert Seasons.parse("2018:") == (2018, raw_layer.current_year())
    with pytest.raises(ValueError):
        Seasons.parse("2020:2010")


def test_backfill_loads_season_range_and_preserves_tables_of_empty_feeds(spark, built):
    raw = make_stores(spark, built).raw
    misnamed_page = fact_landing("results", 2025, 2, entry("cy", 1)) | {
        "file_name": "1999_results__a.json"
    }
    pages = [
        fact_landing("results", 2024, 2, entry("cy", 1)),
        misnamed_page,
        landing_row("races__a.json", "{"),
    ]
    raw_layer.backfill(make_df(spark, "api_pages", pages), raw, Seasons(2025, 2026))
    assert collect_sorted(raw.read("results"), "season", "driver_id") == [(2025, "cy")]
    assert (raw.read("races").count(), raw.read("qualifying").count()) == (2, 4)
    assert collect_sorted(raw.read(raw_layer.QUARANTINE), "body") == [("{",)]


def test_refresh_overwrites_one_season_and_recovers_on_retry(spark, built, monkeypatch):
    raw = make_stores(spark, built).raw
    landings = [
        fact_landing("results", season, 1, entry("cy", 1)) for season in (2024, 2025)
    ]
    pages = make_df(spark, "api_pages", landings)
    mtimes_before = get_parquet_mtimes(built / "raw/results/season=2024")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(raw, "replace_unless_empty", None)
        raw_layer.refresh_season(pages, raw, 2025)
    raw_layer.refresh_season(pages, raw, 2025)
    results = collect_sorted(raw.read("results"), "season", "driver_id")
    assert results == [(2024, "ana"), (2024, "bo"), (2025, "cy")]
    assert get_parquet_mtimes(built / "raw/results/season=2024") == mtimes_before
    assert raw.read("qualifying").filter("season = 2025").count() == 2


def test_refresh_parses_other_seasons_once_and_preserves_their_quarantined_pages(
    spark, tmp_path
):
    raw = make_stores(spark, tmp_path).raw
    misnamed_page = fact_landing("results", 2025, 2, entry("cy", 1)) | {
        "file_name": "1999_results__a.json"
    }
    # These pages are deliberately truncated.
    truncated_pages = [
        landing_row(f"{season}_results__b.json", "{") for season in (2024, 2025)
    ]
    pages = [
        fact_landing("results", 2024, 1, entry("ana", 1)),
        misnamed_page,
        *truncated_pages,
    ]
    input_args = [
        "--pages",
        f"{write_input_tables(tmp_path, api_pages=pages)}/api_pages.parquet",
    ]
    assert run(spark, "backfill", tmp_path, "--seasons", "2024:2025", *input_args) == 0

    corrected_page = fact_landing(
        "results", 2025, 1, entry("bo", 1), entry("cy", 2), digest="b"
    )
    new_misnamed_page = fact_landing("results", 2025, 9, entry("di", 1)) | {
        "file_name": "2023_results__a.json"
    }
    pages += [
        corrected_page,
        new_misnamed_page,
        fact_landing("results", 2022, 1, entry("ed", 1)),
    ]
    write_input_tables(tmp_path, api_pages=pages)
    assert run(spark, "refresh", tmp_path, "--season", "2025", *input_args) == 0
    assert collect_sorted(raw.read(raw_layer.QUARANTINE), "file_name") == [
        ("2024_results__b.json",)
    ]
    assert collect_sorted(raw_layer.season_sizes(raw)) == [
        ("results", 2024, 1, 1, 1),
        ("results", 2025, 4, 3, 9),
    ]

    landings = read_table(spark, tmp_path, "api_pages")
    page_seasons = raw.read(raw_layer.PAGE_SEASONS)
    to_parse_df = raw_layer.select_landings_to_parse(
        landings, page_seasons, Seasons(2025, 2025)
    )
    assert collect_sorted(to_parse_df, "left(file_name, 4)") == [
        ("1999",),
        ("2023",),
        ("2025",),
    ]
    scan_metadata = (
        to_parse_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "body" in scan_metadata.apply("ReadSchema")
    bounds = re.findall(
        r"ThanOrEqual\(file_name,(\d+)", scan_metadata.apply("PushedFilters")
    )
    assert set(bounds) == {"1999", "2023", "2025"}


def test_scan_merge_and_leaders_commands(spark, built, capfd):
    pages = [
        fact_landing("results", 2025, 1, entry("ana", 1)),
        landing_row("races__b.json", ""),
    ]
    input_args = [
        "--pages",
        f"{write_input_tables(built, api_pages=pages)}/api_pages.parquet",
    ]
    assert run(spark, "scan-pages", built, *input_args) == 0
    page_index = make_stores(spark, built).raw.read(raw_layer.PAGE_INDEX)
    assert collect_sorted(page_index, "state", "item_count") == [
        ("current", 1),
        ("unreadable", None),
    ]
    assert run(spark, "merge-results", built, *input_args) == 0
    change_log = TableStore(spark, f"{built}/staged").read(amendments.CHANGE_LOG)
    assert collect_sorted(change_log, "driver_id", "change_type") == [
        ("ana", "update"),
        ("bo", "delete"),
    ]
    assert run(spark, "leaders", built) == 0
    assert "Ana Ødé" in capfd.readouterr().out


def test_build_accepts_custom_lapped_status_pattern(spark, built):
    stores = make_stores(spark, built)
    retirements = stores.raw.read("results").replace("Finished", "Engine", "status")
    stores.raw.replace("results", retirements, raw_layer.SEASON_PARTITION)
    options = [
        "--status-groups",
        f"{built}/groups.csv",
        "--incremental",
        "--keep-going",
    ]
    assert run(spark, "build", built, "--lapped", "^Engine$", *options) == 0
    tables = Warehouse.of_stores(stores.raw, stores.star)
    assert (
        collect_sorted(tables["fct_race_results"], "is_classified_finish OR is_dnf")
        == [(False,)] * 4
    )
    assert ("Engine", "Lapped") in collect_sorted(
        tables["dim_status"], "status_text", "status_group"
    )
    profile = {
        name: tuple(stats) for name, *stats in collect_sorted(profile_keys(tables))
    }
    assert profile["mart_season_summary"] == (2, 2, "2024", "2025")
    assert (profile["fct_pit_stops"][:2], len(profile)) == ((5, 5), 14)


def test_publish_clean_quarantines_rows_that_depend_on_driver_with_null_name(
    spark, built
):
    stores = make_stores(spark, built)
    stores.raw.replace(
        "drivers", stores.raw.read("drivers").replace("Bo", None, "given_name")
    )
    assert (
        run(spark, "publish-clean", built, "--status-groups", f"{built}/groups.csv")
        == 0
    )
    careers = stores.exports.read("mart_driver_career")
    assert collect_sorted(careers, "driver_id", "race_entries", "championships") == [
        ("ana", 2, 1)
    ]
    quarantined_df = TableStore(spark, f"{built}/quarantine").read(
        "fct_driver_standings"
    )
    assert collect_sorted(quarantined_df, "season_year", "reason") == [
        (2024, "relationships"),
        (2025, "champions"),
        (2025, "relationships"),
    ]
    report = TableStore(spark, f"{built}/clean").read(QUALITY_REPORT_TABLE)
    assert set(collect_sorted(report, "outcome")) == {("pass",)}


def test_warning_does_not_fail_check_command(spark, built):
    assert run(spark, "check", built) == 0
    report = make_stores(spark, built).star.read(QUALITY_REPORT_TABLE)
    assert collect_sorted(report.filter("outcome <> 'pass'"), "subject", "outcome") == [
        ("duration_seconds", "warn")
    ]


def test_build_registers_staging_views(spark, built_once):
    assert all(spark.catalog.tableExists(name) for name in STAGING)


def test_weekly_run_rewrites_only_changed_partitions_and_matches_full_rebuild(
    spark, built
):
    stores = make_stores(spark, built)
    swapped_entries = entry("ana", 1), entry("bo", 2)
    pages = [
        *valid_landings(),
        *(
            fact_landing(feed, 2025, 1, *swapped_entries)
            for feed in ("results", "driver_standings")
        ),
        lookup_landing("races", race(2024, 1, date="2024-09-09"), race(2025, 1)),
    ]
    status_groups = make_df(spark, "status_groups", [])
    mtimes_before = get_parquet_mtimes(built / "star/fct_qualifying/season_year=2024")
    write_input_tables(built, api_pages=pages)
    (built / "groups.csv").write_text("status,status_group\n")
    input_args = [
        "--pages",
        f"{built}/api_pages.parquet",
        "--status-groups",
        f"{built}/groups.csv",
    ]
    assert run(spark, "weekly", built, "--season", "2025", *input_args) == 0

    assert (
        mtimes_before
        and get_parquet_mtimes(built / "star/fct_qualifying/season_year=2024")
        == mtimes_before
    )
    assert collect_sorted(
        summarise_fact_changes(stores.star).filter("rewritten").drop("rewritten")
    ) == [
        ("fct_constructor_standings", 2025, 1, 0, 0),
        ("fct_driver_standings", 2025, 2, 2, 2),
        ("fct_pit_stops", 2025, 2, 0, 0),
        ("fct_qualifying", 2025, 2, 0, 0),
        ("fct_race_results", 2024, 2, 2, 2),
        ("fct_race_results", 2025, 2, 2, 2),
    ]
    careers = stores.exports.read("mart_driver_career")
    assert collect_sorted(careers, "driver_id", "wins", "championships") == [
        ("ana", 2, 2),
        ("bo", 0, 0),
    ]
    full_rebuild = Warehouse.of_stores(stores.raw)
    full_rebuild["status_groups"] = status_groups
    for name in STAR:
        assert collect_sorted(stores.star.read(name)) == collect_sorted(
            full_rebuild[name]
        ), name


def test_failed_check_skips_downstream_tables_and_preserves_exports(spark, built):
    stores = make_stores(spark, built)
    pages = make_df(
        spark, "api_pages", [fact_landing("results", 2025, 1, entry("ghost", 1))]
    )
    export_mtimes = get_parquet_mtimes(built / "exports")
    mart_mtimes = get_parquet_mtimes(built / "star/mart_driver_career")
    with pytest.raises(ChecksFailed, match="fct_race_results.driver_key") as exc_info:
        publish.weekly_refresh(pages, make_df(spark, "status_groups", []), stores, 2025)

    assert exc_info.value.skipped == sorted(
        name for name in STAR if name.startswith("mart_")
    )
    assert get_parquet_mtimes(built / "exports") == export_mtimes
    assert get_parquet_mtimes(built / "star/mart_driver_career") == mart_mtimes
    mart_checks = stores.star.read(QUALITY_REPORT_TABLE).filter(
        "table_name LIKE 'mart%'"
    )
    assert set(collect_sorted(mart_checks, "outcome")) == {("skipped",)}
    assert run(spark, "check", built) == 1


def test_failed_export_preserves_all_previous_exports(spark, built):
    stores = make_stores(spark, built)
    before = {name: collect_sorted(stores.exports.read(name)) for name in MARTS}
    stores.star.replace(
        "mart_driver_career", stores.star.read("mart_driver_career").limit(1)
    )
    for path in get_parquet_mtimes(built / "star/mart_season_summary"):
        # Deliberately corrupt the file so that the export fails.
        path.write_bytes(b"damaged")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish.export_marts(stores.star, stores.exports)
    assert {name: collect_sorted(stores.exports.read(name)) for name in MARTS} == before


def test_export_selects_tables_by_name(spark, built):
    stores = make_stores(spark, built)
    assert run(spark, "export", built, "--tables", "dim_driver,no_such_table") == 1
    assert not stores.exports.exists("dim_driver")
    assert publish.export_marts(stores.star, stores.exports, ["dim_driver"]) == {
        "dim_driver": 2
    }


def test_missing_export_yields_empty_leaderboard(spark, built, tmp_path):
    exports = TableStore(spark, str(tmp_path / "partial"))
    empty_df = publish.all_time_leaders(exports)
    publish.export_marts(
        make_stores(spark, built).star, exports, ["mart_constructor_career"]
    )
    leaderboards = publish.all_time_leaders(exports)
    assert empty_df.count() == 0 and empty_df.dtypes == leaderboards.dtypes
    assert collect_sorted(leaderboards, "board", "rank", "name", "wins") == [
        ("constructor_wins", 1, "Red", 2)
    ]


def test_measures_command(spark, built):
    options = [
        "--measures",
        "wins,points",
        "--by",
        "dim_driver.driver_id",
        "--export-as",
        "slice",
    ]
    options += ["--where", "dim_season", "season_year = 2024"]
    assert run(spark, "measures", built, *options) == 0
    exported_df = make_stores(spark, built).exports.read("slice")
    assert collect_sorted(exported_df) == [("ana", 1, 25.0), ("bo", 0, 10.0)]


def test_merge_logs_each_change_exactly_once_across_retries(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    common_fields = {"season": 2025, "grid": 1, "points": 10.0, "status": "Finished"}
    existing_rows = [
        result("ana", 1),
        *(result(d, 2, **common_fields) for d in ("ana", "bo", "cy")),
    ]
    amendments.stage_results(make_df(spark, "raw_results", existing_rows), store)
    mtimes_before = get_parquet_mtimes(tmp_path / "staged_results/season_year=2000")
    amended_page = fact_landing(
        "results", 2025, 1, entry("ana", 1), entry("bo", 2), entry("di", 3), {}
    )
    pages = make_df(spark, "api_pages", [amended_page])

    def fail_unless_change_log(name, *args):
        if name != amendments.CHANGE_LOG:
            raise OSError("stopped")
        TableStore.replace_partitions(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "replace_partitions", fail_unless_change_log)
        amendments.merge_amended_results(pages, store)
    changes = amendments.merge_amended_results(pages, store)
    assert collect_sorted(
        changes, "driver_id", "change_type", "old_position", "new_position"
    ) == [
        ("ana", "update", 2, 1),
        ("cy", "delete", 2, None),
        ("di", "insert", None, 3),
    ]
    assert amendments.merge_amended_results(pages, store).count() == 0
    merged = collect_sorted(
        store.read(amendments.STAGED_RESULTS), "season_year", "driver_id"
    )
    assert merged == [(2000, "ana"), (2025, "ana"), (2025, "bo"), (2025, "di")]
    assert (
        get_parquet_mtimes(tmp_path / "staged_results/season_year=2000")
        == mtimes_before
    )
    assert store.read(amendments.CHANGE_LOG).count() == 3
    assert store.read(amendments.KEYLESS_RESULTS).count() == 1

"""Compare query results with their SQL definitions and check the physical plans."""

from __future__ import annotations

import inspect
import re
from importlib import import_module
from pathlib import Path

import pytest

import chicane.queries
from chicane.queries.definitions import build_sql_definition
from tests.compare import assert_matches_sql

QUERIES_DIR = Path(chicane.queries.__file__).parent
QUERY_MODULES = [
    import_module(f"chicane.queries.{p.parent.name}")
    for p in sorted(QUERIES_DIR.glob("*/*.py"))
]
QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
SQL_DEFINITIONS = {
    p.stem: build_sql_definition(p.stem)
    for p in QUERIES_DIR.rglob("*.sql")
    if p.stem in QUERIES
}
SQL_DEFINITIONS["full_rebuild_and_export"] = build_sql_definition(
    "mart_season_summary",
    instead={
        "raw_results": "backfilled_results",
        "raw_standings": "backfilled_standings",
    },
)

SKEW_HANDLING_QUERIES = [
    "scan_pages",
    "leaderboard_by_era",
    "constructor_wins_by_season",
    "driver_standings",
    "cumulative_points",
    "teammate_battles",
    "race_classification",
    "quick_laps",
    "qualifying_gaps",
    "pace_across_sessions",
    "tyre_degradation",
    "lap_telemetry",
    "delta_time_trace",
    "field_corner_losses",
    "track_dominance_map",
    "pit_strategy_outcomes",
    "teammate_qualifying_history",
    "fuel_corrected_degradation",
    "speed_at_corners",
    "uncomparable_pairs",
]

REPORT_QUERIES = [
    "race_weekend_report",
    "weekend_overview_report",
    "advanced_session_report",
    "corner_time_loss",
    "teammate_corner_report",
]

RUN_JOBS = [
    "backfill_raw_tables",
    "full_rebuild_and_export",
    "quality_report",
    "season_report",
    "corner_time_loss",
    "advanced_session_report",
    "export_wide_tables",
]


def get_physical_plan(spark, name, data_dir):
    return (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_matches_sql_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir)


@pytest.mark.parametrize("name", [*SKEW_HANDLING_QUERIES, *REPORT_QUERIES])
def test_skew_handling_preserves_results(spark, odd_dir, crowded, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_DEFINITIONS[name], odd_dir)


@pytest.mark.parametrize("name", [*RUN_JOBS, "outcomes_by_decade"])
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), SQL_DEFINITIONS[name], empty_dir
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_DEFINITIONS)))
def test_models_and_estimates_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "name", [*SKEW_HANDLING_QUERIES, "slice_measures", "mart_season_summary"]
)
def test_plans_use_equi_joins_and_avoid_single_partition_shuffles(
    spark, small_dir, name
):
    # Allow the global sum at the end of hot key detection: each task sends it only one row.
    single_partition_pattern = r"SinglePartition(?!.*\n.*partial_sum\(_load)"
    forbidden_pattern = (
        f"CartesianProduct|NestedLoop|{single_partition_pattern}|BatchEvalPython"
    )
    assert not re.findall(forbidden_pattern, get_physical_plan(spark, name, small_dir))


@pytest.mark.parametrize(
    "name", ["quick_laps", "fastest_laps", "tyre_degradation", "lap_telemetry"]
)
def test_windows_do_not_partition_by_session_alone_under_skew(
    spark, small_dir, crowded, name
):
    assert not re.findall(
        r"Window \[.*\], \[session_id#\d+L\]", get_physical_plan(spark, name, small_dir)
    )


def test_scans_prune_unused_columns(spark, small_dir):
    assert "sector1_ms" not in get_physical_plan(spark, "tyre_degradation", small_dir)
    assert "throttle" not in get_physical_plan(spark, "delta_time_trace", small_dir)
    assert "fastest_lap" not in get_physical_plan(
        spark, "constructor_wins_by_season", small_dir
    )


def test_career_mart_skips_the_calendar_join(spark, small_dir):
    assert "RaceTable" not in get_physical_plan(spark, "mart_driver_career", small_dir)


def test_results_are_partially_deduplicated_before_the_shuffle(spark, small_dir):
    plan = get_physical_plan(spark, "dedupe_results", small_dir)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lap_telemetry_reads_each_table_once_and_shuffles_the_samples_once(
    spark, small_dir
):
    plan = get_physical_plan(spark, "lap_telemetry", small_dir)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        3,
        2,
        0,
    )


@pytest.mark.parametrize(
    "name, restriction",
    [
        ("lap_time_evolution", "WindowGroupLimit"),
        ("race_pace_distribution", "WindowGroupLimit"),
        ("approx_pace_quartiles", "EqualTo(session_type,R)"),
        ("fuel_corrected_degradation", "EqualTo(session_type,R)"),
    ],
)
def test_laps_are_filtered_before_deduplication(spark, small_dir, name, restriction):
    node = QUERIES[name](spark, small_dir)._jdf.queryExecution().sparkPlan()
    while not re.match(
        r"HashAggregate.*lap_number.*functions=\[\]", node.simpleString(100)
    ):
        node = node.children().head()
    assert restriction in node.toString()


@pytest.mark.parametrize("name", ["check_unique", "check_relationships"])
def test_checks_do_not_rescan_landings_or_raw_results(spark, small_dir, name):
    input_files = " ".join(QUERIES[name](spark, small_dir).inputFiles())
    assert "api_pages" not in input_files and "raw_results" not in input_files

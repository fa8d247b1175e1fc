"""Test modelling rules, measures and data quality checks against hand-computed results."""

from __future__ import annotations

import pytest

from chicane.operators import quality
from chicane.operators.checks import ALL_CHECKS, DATA_CHECKS
from chicane.operators.dashboard import season_results_wide
from chicane.operators.measures import slice_measures
from chicane.operators.staging import dedupe_results
from chicane.plans.models import Warehouse
from tests.builders import (
    valid_landings,
    make_df,
    lookup_landing,
    result,
    collect_sorted,
    standing_row,
)


@pytest.fixture
def warehouse(spark, folder):
    def build_warehouse(**tables):
        return Warehouse.of_folder(
            spark, folder(**{"api_pages": valid_landings(), **tables})
        )

    return build_warehouse


@pytest.fixture
def star(warehouse):
    """Build a warehouse with a small star schema.

    It has two results, three pit stops and one championship in 2024, plus one result
    for a race missing from the calendar.
    """
    common_fields = {"season": 2024, "status": "Finished"}
    return warehouse(
        raw_results=[
            result("ana", 1, **common_fields),
            result("bo", 2, **common_fields),
            result("bo", 1),
        ],
        raw_pit_stops=[
            result("ana", None, season=2024, duration_s=s) for s in (20.0, 21.0, 25.0)
        ],
        raw_standings=[standing_row("ana", 1, season=2024)],
    )


def test_dedupe_keeps_entire_best_finish_row_for_shared_drive(spark):
    rows = [
        result("ana", None, points=9.0),
        result("ana", 11),
        result("ana", 2, points=3.0),
    ]
    results_df = make_df(spark, "raw_results", rows * 2)
    assert collect_sorted(dedupe_results(results_df), "finish_position", "points") == [
        (2, 3.0)
    ]
    assert collect_sorted(dedupe_results(results_df, ["points"])) == [
        (2000, 1, "ana", 3.0)
    ]


def test_all_statuses_except_finished_and_laps_down_are_dnf(warehouse):
    statuses = ["Finished", "+1 Lap", "Lapped", "+1 lap", None]
    results = [
        result("ana", None, n, status=status) for n, status in enumerate(statuses)
    ]
    fact_df = warehouse(raw_results=results)["fct_race_results"]
    flags = collect_sorted(
        fact_df, "round_number", "is_dnf", "is_win", "position_order"
    )
    assert flags == [(n, n >= 2, None, 999) for n in range(5)]


def test_laps_down_rule_takes_precedence_over_status_lookup(warehouse):
    groups = {"+2 Laps": "Not Classified", "Engine": "Mechanical", "Seat": None}
    tables = warehouse(
        api_pages=[
            lookup_landing("status", *({"status": s} for s in [*groups, "Lapped"]))
        ],
        status_groups=[
            {"status": status, "status_group": g} for status, g in groups.items()
        ],
    )
    assert dict(
        collect_sorted(tables["dim_status"], "status_text", "status_group")
    ) == {
        "+2 Laps": "Lapped",
        "Engine": "Mechanical",
        "Seat": "Other",
        "Lapped": "Other",
    }


def test_dimension_keeps_latest_record_including_nulls(warehouse):
    named_record = {"constructorId": "red", "name": "Red"}
    latest = lookup_landing(
        "constructors",
        named_record,
        {"constructorId": "red"},
        {"name": "No id"},
        minute=1,
    )
    tables = warehouse(
        api_pages=[latest, lookup_landing("constructors", named_record, digest="b")]
    )
    constructors_df = tables["dim_constructor"]
    assert collect_sorted(constructors_df, "constructor_id", "constructor_name") == [
        ("red", None)
    ]


def test_two_winning_cars_count_as_one_win_and_two_podiums(warehouse):
    tables = warehouse(raw_results=[result("ana", 1), result("bo", 1)])
    career_df = tables["mart_constructor_career"]
    assert collect_sorted(career_df, "wins", "podium_finishes", "career_points") == [
        (1, 2, None)
    ]


def test_season_results_pivot_has_one_column_per_selected_round(spark):
    results = [
        result("ana", 1, 1),
        result("ana", 3, 7),
        result("bo", 2, 7),
        result("cy", 1, 9),
    ]
    wide_df = season_results_wide(
        dedupe_results(make_df(spark, "raw_results", results)), 2000, [1, 7]
    )
    assert collect_sorted(wide_df, "driver_id", "round_1", "round_7") == [
        ("ana", 1, 3),
        ("bo", None, 2),
    ]


def test_measures_from_multiple_facts_do_not_fan_out(star):
    measures = ["wins", "avg_pit_stop_s", "championships"]
    sliced_df = slice_measures(star, measures, ["dim_driver.driver_id"])
    assert collect_sorted(sliced_df) == [("ana", 1, 22.0, 1), ("bo", 1, None, 0)]


def test_dimension_filter_applies_only_to_related_facts(star):
    no_match_filter = {"dim_status": "status_text = 'Engine'"}
    sliced_df = slice_measures(
        star, ["race_entries", "win_rate", "championships"], filters=no_match_filter
    )
    assert collect_sorted(sliced_df) == [(0, None, 1)]


def test_measure_repeats_across_unrelated_dimension_attribute(star):
    sliced_df = slice_measures(star, ["championships"], ["dim_circuit.country"])
    assert collect_sorted(sliced_df) == [("(blank)", 1), ("Norland", 1)]


def test_season_filter_propagates_to_results_through_race_dimension(star):
    season_filter = {"dim_season": "season_year > 0"}
    sliced_df = slice_measures(star, ["wins"], ["dim_season.decade"], season_filter)
    assert collect_sorted(sliced_df) == [(2020, 1)]


def test_rejects_unknown_measures_and_dimensions():
    with pytest.raises(ValueError, match="dim_tyre, laps_led"):
        slice_measures({}, ["laps_led"], ["dim_tyre.compound"])


def test_champion_check_requires_exactly_one_champion_with_max_points(warehouse):
    season_positions = {1: [2], 2: [1, 2], 3: [1, 1]}
    rows = [
        standing_row("ana", p, season=s, points=9.0)
        for s, ranks in season_positions.items()
        for p in ranks
    ]
    rows += [
        standing_row("ana", 1, season=4, points=5.0),
        standing_row("bo", 2, season=4, points=6.0),
    ]
    violations_df = quality.check_champions(warehouse(raw_standings=rows))
    assert collect_sorted(violations_df, "season_year", "rule_name") == [
        (1, "one_champion"),
        (3, "one_champion"),
        (4, "champion_max_points"),
    ]


def test_quality_report_fails_or_warns_only_on_injected_errors(warehouse):
    valid_fields = {"season": 2024, "status": "Finished"}
    tables = warehouse(
        api_pages=[
            *valid_landings(),
            lookup_landing("circuits", {"circuitId": "ring"}, {}, digest="b"),
        ],
        raw_results=[
            result("ana", 1, grid=41, **valid_fields),
            result("ghost", 2, grid=40, **valid_fields),
        ],
        raw_pit_stops=[result("ana", None, season=2024, duration_s=600.5)],
    )
    report = quality.quality_report(tables).collect()
    assert len(report) == len(DATA_CHECKS) == 51
    assert sorted(tuple(row) for row in report if row.outcome != "pass") == [
        ("not_null", "circuits", "circuitId", 1, "fail"),
        ("relationships", "fct_race_results", "driver_key", 1, "fail"),
        ("unique", "circuits", "key", 1, "fail"),
        ("values", "fct_pit_stops", "duration_seconds", 1, "warn"),
        ("values", "fct_race_results", "grid_position", 1, "fail"),
    ]


def test_check_identifiers_are_unique():
    assert len({(c.kind, c.table, c.subject) for c in ALL_CHECKS}) == len(ALL_CHECKS)

"""Test that warehouse steps minimise shuffled and scanned data while keeping counts exact."""

from __future__ import annotations

import pytest

from chicane.operators import marts, sieve
from chicane.operators.checks import Unique
from chicane.operators.quality import check_unique
from chicane.plans import incremental
from chicane.plans.models import FACTS, Warehouse
from chicane.plans.raw_layer import SEASON_PARTITION
from chicane.queries.staging import results_enriched
from chicane.sources.files import written
from chicane.sources.store import TableStore
from tests.builders import valid_landings, make_df, result, collect_sorted
from tests.exchanges import get_exchanged_columns, find_exchanges, find_scans


def test_fact_build_and_update_do_not_shuffle_surrogate_keys(spark, writes):
    raw_store = TableStore.scratch(spark, "raw")
    star_store = TableStore.scratch(spark, "star")
    for position in (2, 3):
        qualifying_df = make_df(
            spark, "raw_qualifying", [result("ana", 1), result("bo", position)]
        )
        raw_store.replace("qualifying", qualifying_df, SEASON_PARTITION)
        tables = Warehouse.of_stores(raw_store)
        incremental.update_fact_table(
            tables, star_store, "fct_qualifying", incremental=True
        )
        assert collect_sorted(star_store.read("fct_qualifying")) == collect_sorted(
            tables["fct_qualifying"]
        )

    assert star_store.read_note("fct_qualifying", "last_build")["changes"] == {
        "2000": [1, 1]
    }
    assert not [
        column for column in get_exchanged_columns(*writes) if column.endswith("_key")
    ]


def test_incremental_update_scans_only_changed_raw_partitions(spark, folder, writes):
    raw_store = TableStore.scratch(spark, "raw")
    star_store = TableStore.scratch(spark, "star")
    races_df = written(
        Warehouse.of_folder(spark, folder(api_pages=valid_landings()))["dim_race"]
    )
    initial_rows = [result("ana", 1, season=season) for season in (2023, 2024, 2025)]
    edge_cases = [
        ("ana", 1, 1),
        ("ana", 2, 1),
        (None, 3, 1),
        (None, None, 1),
        ("bo", 1, None),
    ]
    for load_id, rows in enumerate(
        [initial_rows, [result(*row, season=2025) for row in edge_cases]]
    ):
        raw_store.replace_partitions(
            "results", make_df(spark, "raw_results", rows), SEASON_PARTITION
        )
        raw_store.write_note("results", "refreshes", {"2025": str(load_id)})
        tables = Warehouse.of_stores(raw_store)
        tables["dim_race"] = races_df
        writes.clear()
        incremental.update_fact_table(
            tables, star_store, "fct_race_results", incremental=True
        )

    assert collect_sorted(star_store.read("fct_race_results")) == collect_sorted(
        tables["fct_race_results"]
    )
    assert star_store.read_note("fct_race_results", "last_build")["changes"] == {
        "2025": [2, 0]
    }
    scans = find_scans(raw_store.path("results"), *writes)
    assert {scan.selectedPartitions().partitionCount() for scan in scans} == {1}


def test_change_counts_compare_full_rows_and_include_duplicates(spark):
    schema = "season_year BIGINT, a STRING, b STRING, points DOUBLE"
    duplicate_row = (3, "x", "y", 1.0)
    nan_row = (4, None, None, float("nan"))
    old = [
        (1, "x", None, 1.0),
        (2, "x", "y", 0.0),
        duplicate_row,
        nan_row,
        (5, "", None, None),
    ]
    new = [
        (1, None, "x", 1.0),
        (2, "x", "y", -0.0),
        *[duplicate_row] * 3,
        nan_row,
        (5, None, None, None),
    ]
    changes = incremental._count_row_changes(
        *(spark.createDataFrame(rows, schema) for rows in (old, new))
    )
    assert changes == {"1": [1, 1], "3": [2, 0], "5": [1, 1]}


def test_change_summary_counts_seasons_of_all_facts_in_one_shuffle(spark):
    star_store = TableStore.scratch(spark, "star")
    updated, unchanged, rebuilt, no_metadata, empty = FACTS
    seasons_by_fact = {
        updated: [1, 1, 2, None],
        unchanged: [1],
        rebuilt: [1],
        no_metadata: [None],
        empty: [],
    }
    for name, seasons in seasons_by_fact.items():
        fact_df = spark.createDataFrame(
            [(s, None) for s in seasons], "season_year BIGINT, points DOUBLE"
        )
        star_store.replace(name, fact_df, incremental.SEASON_YEAR_PARTITION)
    for name, changes in {updated: {"1": [2, 1]}, unchanged: {}, rebuilt: None}.items():
        star_store.write_note(name, "last_build", {"changes": changes})

    summary_df = incremental.summarise_fact_changes(star_store)

    assert set(summary_df.collect()) == {
        (updated, 1, 2, 2, 1, True),
        (updated, 2, 1, 0, 0, False),
        (updated, None, 1, 0, 0, False),
        (unchanged, 1, 1, 0, 0, False),
        (rebuilt, 1, 1, None, None, True),
        (no_metadata, None, 1, None, None, True),
    }
    assert len(list(find_exchanges(summary_df))) == 1


def test_constructor_career_aggregates_to_season_grain_before_shuffle(spark, folder):
    positions_by_round = {1: (1, 1), 2: (2, None), 2**40: (3, 1), None: (1, 2)}
    rows = [
        result(d, p, n)
        for n, positions in positions_by_round.items()
        for d, p in zip("ab", positions)
    ]
    tables = Warehouse.of_folder(
        spark, folder(api_pages=valid_landings(), raw_results=rows)
    )
    input_tables = ("fct_race_results", "fct_constructor_standings", "dim_constructor")
    careers_df = marts.mart_constructor_career(
        *(written(tables[name]) for name in input_tables)
    )

    assert collect_sorted(careers_df, "races_entered", "wins", "podium_finishes") == [
        (4, 3, 7)
    ]
    assert "round_number" not in get_exchanged_columns(careers_df)


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("words, most_sent", [(1, 100), (sieve.WORDS, 6)])
def test_unique_check_shuffles_only_candidate_duplicates(
    spark, fixed_plans, monkeypatch, words, most_sent
):
    monkeypatch.setattr(sieve, "WORDS", words)
    tables = {"items": spark.range(1003).selectExpr("string(id % 1000) AS item_key")}
    duplicates_df = check_unique(tables, [Unique("items", "item_key")])

    assert sorted(duplicates_df.collect()) == [("items", key, 2) for key in "012"]
    exchanges = [
        node
        for node in find_exchanges(duplicates_df)
        if "key_value" in node.schema().fieldNames()
    ]
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges)
        <= most_sent
    )


def test_calendar_join_does_not_shuffle_derived_keys_or_flags(spark, folder, shuffled):
    rows = [result("ana", 1, round_number, season=2024) for round_number in (1, 2)]
    enriched_df = results_enriched(
        spark, folder(api_pages=valid_landings(), raw_results=rows)
    )

    assert collect_sorted(enriched_df, "round_number", "string(race_date)") == [
        (1, "2024-05-01"),
        (2, None),
    ]
    derived_columns = {
        "result_key",
        "driver_key",
        "constructor_key",
        "status_key",
        "is_win",
        "is_dnf",
    }
    assert derived_columns <= set(enriched_df.columns) - get_exchanged_columns(
        enriched_df
    )

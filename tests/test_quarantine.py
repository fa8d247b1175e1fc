"""Compare quarantined rows with a pure-Python reference validation of the DuckDB tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from chicane.functions.racing import STATUS_GROUPS
from chicane.operators import screening
from chicane.operators.checks import PRIMARY_KEYS, RELATIONSHIP_CHECKS
from chicane.plans import quarantine
from chicane.plans.models import FACTS, Warehouse
from chicane.plans.warehouse import LAYERS
from chicane.queries.definitions import build_sql_definition
from chicane.queries.warehouse import quarantine_and_publish
from chicane.sources.store import TableStore
from tests.builders import valid_landings, lookup_landing, result, collect_sorted
from tests.compare import connect
from tests.exchanges import get_exchanged_columns, find_scans

REQUIRED_NAME_COLUMNS = {
    "dim_driver": "full_name",
    "dim_constructor": "constructor_name",
}
VALID_RANGES = {
    "dim_circuit": [("latitude", -90, 90), ("longitude", -180, 180)],
    "fct_race_results": [("points", 0, 50), ("grid_position", 0, 40)],
}


def expected_row_violation(table_name, row, valid_keys):
    if (
        table_name in REQUIRED_NAME_COLUMNS
        and row[REQUIRED_NAME_COLUMNS[table_name]] is None
    ):
        return "not_null"
    ranges = VALID_RANGES.get(table_name, [])
    if any(row[c] is not None and not low <= row[c] <= high for c, low, high in ranges):
        return "values"
    if table_name == "dim_status" and row["status_group"] not in STATUS_GROUPS:
        return "values"
    fk_checks = [
        c
        for c in RELATIONSHIP_CHECKS
        if c.table == table_name and row[c.column] is not None
    ]
    return (
        "relationships"
        if any(row[c.column] not in valid_keys[c.parent] for c in fk_checks)
        else None
    )


def has_valid_champion(season_rows):
    champion_points = [row["points"] for row in season_rows if row["is_champion"]]
    points = [row["points"] for row in season_rows if row["points"] is not None]
    return len(champion_points) == 1 and (
        champion_points[0] is None or champion_points[0] >= max(points)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_quarantine_matches_reference_validation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    quarantine_counts = Counter()
    valid_keys = {}
    for name in (name for layer in LAYERS[:-1] for name in layer):
        with connect(data_dir) as connection:
            rows = (
                connection.sql(build_sql_definition(name)).to_arrow_table().to_pylist()
            )
        rows_by_key, valid_rows = defaultdict(list), {}
        for row in rows:
            if violation := expected_row_violation(name, row, valid_keys):
                quarantine_counts[name, row[PRIMARY_KEYS[name]], violation] += 1
            else:
                rows_by_key[row[PRIMARY_KEYS[name]]].append(row)
        for key, key_rows in rows_by_key.items():
            if all(row == key_rows[0] for row in key_rows):
                valid_rows[key] = key_rows[0]
            quarantine_counts[name, key, "unique"] += len(key_rows) - (
                key in valid_rows
            )
        if name == "fct_driver_standings":
            for key, row in valid_rows.items():
                season_rows = [
                    r
                    for r in valid_rows.values()
                    if r["season_year"] == row["season_year"]
                ]
                quarantine_counts[name, key, "champions"] += not has_valid_champion(
                    season_rows
                )
        valid_keys[name] = set(valid_rows)
    expected = sorted(
        (*key, count) for key, count in quarantine_counts.items() if count
    )
    assert (
        expected and collect_sorted(quarantine_and_publish(spark, data_dir)) == expected
    )


def test_only_suspect_rows_are_joined_and_compared(
    spark, folder, monkeypatch, either_way
):
    valid_rows = [result(f"d{n}", n) for n in range(200)]
    invalid_rows = [result("d1", 1), result("d2", 7), result("unlisted", 9)]
    tables = Warehouse.of_folder(
        spark, folder(raw_qualifying=[*valid_rows, *invalid_rows])
    )
    keys_df = tables["stg_qualifying"].filter("driver_id <> 'unlisted'")
    dimensions = {
        f"dim_{entity}": keys_df.select(f"{entity}_key").distinct()
        for entity in ("race", "driver")
    }
    spies = {
        n: Mock(wraps=getattr(screening, n))
        for n in ("lookup_join", "_mark_repeated_keys")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(screening, name, spy)

    validated_df = screening.validate_rows(
        "fct_qualifying", tables["fct_qualifying"], dimensions
    )

    reasons = Counter(row.reason for row in validated_df.collect())
    assert reasons == {None: 199, "unique": 3, "relationships": 1}
    assert (
        max(call.args[0].count() for s in spies.values() for call in s.call_args_list)
        == 5
    )


def screen_pit_stops(store, stops):
    schema = "pit_stop_key STRING, race_key STRING, driver_key STRING"
    keys_df = store.spark.createDataFrame(
        [("", "gp", "ana")] * 2 + [("", None, None)], schema
    )
    dimensions = {
        f"dim_{entity}": keys_df.select(f"{entity}_key")
        for entity in ("race", "driver")
    }
    stops_df = store.keep("stops", store.spark.createDataFrame(stops, schema))
    return screening.validate_rows("fct_pit_stops", stops_df, dimensions)


def test_foreign_key_checks_share_a_scan_and_duplicates_are_compared_once(
    spark, writes
):
    store = TableStore.scratch(spark, "facts")
    validated_df = screen_pit_stops(
        store, [("a", "gp", "ana")] * 2 + [("b", "ghost", "ghost")]
    )

    # One scan each for the foreign keys, the primary key and the suspect rows.
    assert len(find_scans(store.path("stops"), *writes)) == 3
    assert not get_exchanged_columns(validated_df)


ORPHAN_KEY_CASES = [
    ("a", "ana", "ana", "relationships"),
    ("b", "gp", "", "relationships"),
    ("c", "gp", "ana", None),
    ("d", None, None, None),
]
DUPLICATE_KEY_CASES = [
    ("a", "gp", None, None),
    ("a", "gp", None, "unique"),
    (None, "gp", "ana", "unique"),
    (None, None, "ana", "unique"),
]


@pytest.mark.parametrize(
    "marked",
    [[], ORPHAN_KEY_CASES, DUPLICATE_KEY_CASES, ORPHAN_KEY_CASES + DUPLICATE_KEY_CASES],
)
def test_validation_distinguishes_null_keys_and_keys_from_other_dimensions(
    spark, marked
):
    validated_df = screen_pit_stops(
        TableStore.scratch(spark, "facts"), [row[:3] for row in marked]
    )
    assert Counter(map(tuple, validated_df.collect())) == Counter(marked)


def test_quarantine_split_preserves_rows_of_derived_and_overridden_facts(spark, folder):
    stop = dict(season=2024, round=1, stop=1)
    data_dir = folder(
        api_pages=[
            *valid_landings(),
            lookup_landing(
                "drivers",
                dict(driverId="_null_", givenName="N", familyName="N"),
                digest="b",
            ),
        ],
        raw_results=[
            result(d, 1, season=2024, status="Finished") for d in ("ana", "unlisted")
        ],
        raw_qualifying=[result("ana", 1, season=2024)],
        raw_pit_stops=[stop, stop | {"driver_id": "_null_"}],
    )
    tables, expected = (Warehouse.of_folder(spark, data_dir) for _ in range(2))
    override_df = tables["fct_qualifying"].replace(1, 5, ["round_number"])
    tables["fct_qualifying"] = expected["fct_qualifying"] = override_df
    clean, quarantined, exports = (
        TableStore.scratch(spark, n) for n in ("clean", "aside", "exports")
    )

    quarantine.quarantine_and_publish(tables, clean, quarantined, exports)

    for name in FACTS:
        union_df = clean.read(name).union(quarantined.read(name).drop("reason"))
        assert union_df.columns == expected[name].columns and collect_sorted(
            union_df
        ) == collect_sorted(expected[name])
    assert collect_sorted(quarantined.read("fct_pit_stops"), "reason") == [("unique",)]


def test_row_wise_facts_are_validated_without_materialization(spark, folder, writes):
    stop = dict(season=2024, round=1, driver_id="ana", stop=1)
    edge_cases = [
        stop | {"driver_id": None},
        stop | {"driver_id": ""},
        stop | {"stop": None},
    ]
    data_dir = folder(
        api_pages=valid_landings(), raw_pit_stops=[stop, stop, *edge_cases]
    )
    tables = Warehouse.of_folder(spark, data_dir)

    stops = quarantine._materialize_fact_if_needed(tables, "fct_pit_stops")
    qualifying = quarantine._materialize_fact_if_needed(tables, "fct_qualifying")

    assert not [df for df in writes if {"stop_number", "q1_time"} & set(df.columns)]
    assert qualifying.isEmpty()
    validated_df = screening.validate_rows("fct_pit_stops", stops, tables)
    reasons = Counter(row.reason for row in validated_df.collect())
    assert reasons == {None: 2, "unique": 1, "relationships": 2}


def test_fact_parsed_from_pages_is_materialized(spark, folder):
    landings = Warehouse.of_folder(spark, folder(api_pages=valid_landings()))[
        "landings"
    ]
    fact_df = quarantine._materialize_fact_if_needed(
        Warehouse({"landings": lambda: landings}), "fct_qualifying"
    )
    assert not set(fact_df.inputFiles()) & set(landings.inputFiles())


def test_results_are_not_materialized_before_the_calendar_join(
    spark, folder, writes, monkeypatch
):
    mock_job = Mock()
    monkeypatch.setattr(quarantine, "quarantine_and_publish", mock_job)
    monkeypatch.setattr(quarantine, "quarantined_keys", Mock())
    rows = [result("ana", 2), result("ana", 1), result(None, None), result(None, 3)]

    quarantine_and_publish(spark, folder(raw_results=rows))

    assert not [df for df in writes if "finish_position" in df.columns]
    assert collect_sorted(
        mock_job.call_args.args[0]["fct_race_results"], "finish_position"
    ) == [(1,), (3,)]

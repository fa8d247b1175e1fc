"""Test that data quality checks share table scans and report exact failure counts."""

from __future__ import annotations

import pytest

from chicane.operators import sieve
from chicane.operators.checks import (
    CHAMPION_CHECKS,
    Between,
    NotNull,
    OneOf,
    Relationship,
    Unique,
)
from chicane.plans.warehouse import run_checks
from chicane.sources.store import TableStore
from tests.builders import collect_sorted
from tests.exchanges import find_scans

PIT_STOPS_SCHEMA = "pit_stop_key STRING, driver_key STRING, seconds DOUBLE, tyre STRING"
CHECKS = [
    NotNull("fct_pit_stops", "driver_key", "tyre"),
    NotNull("fct_pit_stops", "pit_stop_key"),
    Relationship("fct_pit_stops", "driver_key"),
    Unique("dim_driver", "driver_key"),
    Unique("fct_pit_stops", "pit_stop_key"),
    Between("fct_pit_stops", "seconds", 0, 600, severity="warn"),
    OneOf("fct_pit_stops", "tyre", ("soft",)),
]


def get_check_outcomes(store, pit_stops):
    drivers = store.spark.createDataFrame(
        [("ana",), ("ana",), (None,)], "driver_key STRING"
    )
    pit_stops = store.keep(
        "stops", store.spark.createDataFrame(pit_stops, PIT_STOPS_SCHEMA)
    )
    report = run_checks(
        store.spark, {"dim_driver": drivers, "fct_pit_stops": pit_stops}, CHECKS
    )
    return [(row.failures, row.outcome) for row in sorted(report.collect())]


@pytest.mark.parametrize("keys, scans", [("abc", 1), ("abb", 2)])
def test_table_is_rescanned_only_for_duplicate_keys(spark, writes, keys, scans):
    store = TableStore.scratch(spark, "star")
    get_check_outcomes(store, [(key, "ana", 20.0, "soft") for key in keys])
    assert len(find_scans(store.path("stops"), *writes)) == scans


def test_failure_counts_are_exact_with_nulls_duplicates_and_empty_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    pit_stops = [
        *[("a", "ghost", 601.0, "wet")] * 3,
        *[(None, None, None, None)] * 2,
        ("", "", float("nan"), ""),
        ("", None, -0.0, "soft"),
        *((str(i), "ana", 600.0, "soft") for i in range(100)),
    ]
    failures, outcomes = zip(
        *get_check_outcomes(TableStore.scratch(spark, "star"), pit_stops)
    )
    assert failures == (3, 2, 4, 1, 2, 4, 4)
    assert outcomes == (*["fail"] * 5, "warn", "fail")


def test_checks_pass_on_empty_tables(spark):
    standings_schema = "season_year BIGINT, is_champion BOOLEAN, points DOUBLE"
    schemas = dict(
        fct_pit_stops=PIT_STOPS_SCHEMA,
        dim_driver=PIT_STOPS_SCHEMA,
        fct_driver_standings=standings_schema,
    )
    tables = {
        name: spark.createDataFrame([], schema) for name, schema in schemas.items()
    }
    for checks in (CHECKS, CHAMPION_CHECKS):
        report = run_checks(spark, tables, checks)
        assert collect_sorted(report, "failures", "outcome") == [(0, "pass")] * len(
            checks
        )

from __future__ import annotations

import pytest

from chicane.operators import ingest
from chicane.plans import raw_layer
from chicane.plans.models import Warehouse
from chicane.sources.pages import FACT_FEEDS, is_readable, read_page_files
from chicane.sources.store import TableStore
from tests.builders import (
    entry,
    fact_landing,
    make_df,
    landing_row,
    lookup_landing,
    page_body,
    race,
    collect_sorted,
)


def make_latest_pages(spark, *landings):
    return ingest.latest_landings(make_df(spark, "api_pages", list(landings)))


def test_only_complete_json_objects_are_readable(spark):
    body = fact_landing("results", 2021, 1, entry("ana", 1))["body"]
    readable = [
        body,
        f" {body}\n",
        '{"MRData": {}}',
        '{"MRData": {"RaceTable": 5}, "x": []}',
    ]
    # Deliberately malformed bodies, including every possible truncation.
    malformed = [body[:length] for length in range(len(body))]
    malformed += [
        body + suffix for suffix in ("x", "}", "]", body, f",{body}", ',"a":1')
    ]
    malformed += [
        body + suffix for suffix in ('],"x":[1', '],"parts":[{},{"MRData":{}}', "]}")
    ]
    malformed += [
        None,
        f"[{body}]",
        body.replace('"', "'"),
        '{"MRData": []}',
        '{"MRData": null}',
    ]
    malformed += ['{"MRData": ""}', '{"mrdata": {}}', "<html></html>"]
    payloads = enumerate(readable + malformed)
    landings = [
        landing_row(f"2021_results__{n}.json", payload) for n, payload in payloads
    ]
    pages = make_latest_pages(spark, *landings)
    assert {row.body for row in pages.filter(is_readable()).collect()} == set(readable)
    assert collect_sorted(ingest.ingest_results(pages), "driver_id") == [("ana",)] * 2


@pytest.mark.parametrize("feed", FACT_FEEDS)
def test_non_object_entries_are_counted_and_do_not_affect_valid_entries(spark, feed):
    first, last = (
        entry(driver, 1, driver, driverId=driver) for driver in ("ana", "bo")
    )
    # Deliberately malformed entries.
    last["Constructors"].insert(0, "junk")
    landing = fact_landing(feed, 2021, 1, first, "junk", [1], None, last)
    landing["body"] = landing["body"].replace('[{"season"', '[7, {"season"')
    landings = make_df(
        spark, "api_pages", [landing, lookup_landing("races", "junk", race(2021, 1), 3)]
    )
    tables = Warehouse({"landings": lambda: landings})
    id_column = "driver_id" if feed == "pit_stops" else "constructor_id"
    assert collect_sorted(tables[feed], id_column) == [
        ("ana",),
        ("bo",),
        *[(None,)] * 3,
    ]
    assert collect_sorted(tables["races"], "season") == [(2021,), (None,), (None,)]
    assert collect_sorted(ingest.index_pages(landings), "item_count") == [(3,), (5,)]


def test_latest_landing_supersedes_earlier_ones_even_if_unreadable(spark):
    pages = make_latest_pages(
        spark,
        lookup_landing("seasons", {"season": "1"}, minute=5),
        lookup_landing("seasons", {"season": "2"}, minute=5),
        lookup_landing("seasons", {"season": "3"}, minute=4),
        lookup_landing("seasons", {"season": "4"}, digest="b"),
        landing_row("seasons__b.json", None, minute=1),
    )
    assert collect_sorted(ingest.ingest_seasons(pages), "season") == [(2,)]


def test_ingest_results_handles_multi_page_races_and_missing_fields(spark):
    timed_entry = entry(
        "ana", 1, Time={"millis": " 5000"}, FastestLap={"Time": {"time": "1:20.1"}}
    )
    sprint_body = fact_landing("results", 2021, 1, entry("cy", 1))["body"]
    pages = make_latest_pages(
        spark,
        fact_landing("results", 2021, 1, timed_entry),
        fact_landing("results", 2021, 1, entry("bo", "2.0"), {}, digest="b"),
        landing_row("2021_sprint_results__a.json", sprint_body),
    )
    results = ingest.ingest_results(pages)
    assert collect_sorted(
        results, "driver_id", "position", "time_millis", "fastest_lap_time"
    ) == [
        ("ana", 1, 5000, "1:20.1"),
        ("bo", None, None, None),
        (None, None, None, None),
    ]


def test_pit_stops_require_a_matching_race_from_2011_onward(spark):
    stops = {"duration": "22.5"}, {"duration": "1:02.500"}
    pages = make_latest_pages(
        spark,
        lookup_landing("races", race(2010, 1), race(2011, 1), race(2011, 1)),
        *(
            fact_landing("pit_stops", *key, *stops)
            for key in ((2010, 1), (2011, 1), (2011, 2))
        ),
    )
    pit_stops = ingest.ingest_pit_stops(pages, ingest.ingest_races(pages))
    assert collect_sorted(pit_stops, "season", "round", "duration_s") == [
        (2011, 1, 22.5),
        (2011, 1, None),
    ]


def test_driver_standings_use_the_last_constructor(spark):
    multi_team = entry(
        "ana", 1, Constructors=[{"constructorId": "red"}, {"constructorId": "blue"}]
    )
    no_team = entry("bo", 2, Constructors=[])
    pages = make_latest_pages(
        spark, fact_landing("driver_standings", 2021, 9, multi_team, no_team)
    )
    standings = ingest.ingest_driver_standings(pages)
    assert collect_sorted(standings, "driver_id", "constructor_id") == [
        ("ana", "blue"),
        ("bo", None),
    ]


def test_missing_pages_use_the_max_reported_total(spark):
    landings = [
        landing_row(
            "drivers__a.json", page_body("drivers", [], offset="0", total="150")
        ),
        landing_row(
            "drivers__b.json", page_body("drivers", [], offset="100", total="150")
        ),
        landing_row("drivers__b.json", "", minute=1),
        landing_row(
            "drivers__c.json", page_body("drivers", [], offset="200", total="330")
        ),
        landing_row("races__a.json", page_body("races", [], offset="0", total="100")),
        landing_row("status__a.json", None),
    ]
    assert collect_sorted(
        ingest.missing_pages(make_df(spark, "api_pages", landings))
    ) == [
        ("drivers", "", 100, 330, 100),
        ("drivers", "", 300, 330, 30),
    ]


def test_missing_pages_of_a_large_collection_span_multiple_blocks(spark):
    landings = [
        landing_row(
            "races__a.json", page_body("races", [], offset="0", total="25000001")
        )
    ]
    missing = ingest.missing_pages(make_df(spark, "api_pages", landings))
    totals = collect_sorted(
        missing, "count(DISTINCT page_offset)", "sum(missing_items)"
    )
    assert totals == [(250_000, 25_000_001 - 100)]


def test_scan_pages_quarantines_only_current_unreadable_pages(spark, tmp_path):
    landings = [
        landing_row("seasons__a.json", "old"),
        lookup_landing("seasons"),
        landing_row("x__a.json", "bad"),
    ]
    store = TableStore(spark, str(tmp_path))
    index = raw_layer.scan_pages(make_df(spark, "api_pages", landings), store)
    assert collect_sorted(index, "state", "feed", "item_count") == [
        ("current", "seasons", 0),
        ("superseded", "seasons", None),
        ("unreadable", "unknown", None),
    ]
    assert collect_sorted(store.read(raw_layer.QUARANTINE), "file_name", "body") == [
        ("x__a.json", "bad")
    ]


def test_read_page_files_loads_json_files_as_landings(spark, tmp_path):
    body = '{"MRData": {"DriverTable":\n {"Drivers": [{"driverId": "zoë"}]}}}'
    (tmp_path / "drivers__a.json").write_text(body, encoding="utf-8")
    (tmp_path / "drivers__b.txt").write_text(body, encoding="utf-8")
    drivers = ingest.ingest_drivers(
        ingest.latest_landings(read_page_files(spark, str(tmp_path)))
    )
    assert collect_sorted(drivers, "driver_id", "file_name") == [
        ("zoë", "drivers__a.json")
    ]

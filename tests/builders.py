"""Builders for small input tables. All names, results and pages are synthetic test data."""

from __future__ import annotations

import datetime
import json
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chicane.sources.pages import FEEDS
from chicane.sources.schemas import INPUT_SCHEMAS

_fetch_ids = count(1)
_BASE_TIMESTAMP = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table, filling omitted columns with nulls."""
    return pa.Table.from_pylist(rows, _arrow_schema(name))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_input_tables(path: Path, **tables: list[dict]) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def landing_row(file_name: str, body: str | None, minute: int = 0) -> dict:
    fetched_at = _BASE_TIMESTAMP + datetime.timedelta(minutes=minute)
    return dict(
        fetch_id=next(_fetch_ids), file_name=file_name, fetched_at=fetched_at, body=body
    )


def page_body(feed: str, items: list[dict], **header: str) -> str:
    return json.dumps(
        {"MRData": {**header, FEEDS[feed].table: {FEEDS[feed].listing: items}}}
    )


def lookup_landing(feed: str, *items: dict, digest: str = "a", minute: int = 0) -> dict:
    return landing_row(f"{feed}__{digest}.json", page_body(feed, list(items)), minute)


def fact_landing(
    feed: str,
    season: int,
    number: int,
    *entries: dict,
    digest: str = "a",
    minute: int = 0,
) -> dict:
    """Build a landed page with the entries for one race, or for the standings after it."""
    spec = FEEDS[feed]
    prefix = "_".join([*map(str, (season, number)[: spec.numbers]), spec.stem])
    item = {"season": str(season), "round": str(number), spec.entries: list(entries)}
    return landing_row(f"{prefix}__{digest}.json", page_body(feed, [item]), minute)


def entry(
    driver: str, position: int | str, team: str = "red", **members: object
) -> dict:
    """Build an entry that is valid for the results, qualifying and both standings feeds."""
    return {
        "Driver": {"driverId": driver},
        "Constructor": {"constructorId": team},
        "Constructors": [{"constructorId": team}],
        "position": str(position),
        "grid": "1",
        "points": "25" if position == 1 else "10",
        "status": "Finished",
        **members,
    }


def race(season: int, number: int, date: str | None = None) -> dict:
    return {
        "season": str(season),
        "round": str(number),
        "Circuit": {"circuitId": "ring"},
        "date": date or f"{season}-05-01",
    }


def valid_landings() -> list[dict]:
    """Build two single-race seasons that pass every check: ana wins 2024 and bo wins 2025."""
    drivers = [
        {"driverId": d, "givenName": d.title(), "familyName": "Ødé"}
        for d in ("ana", "bo")
    ]
    pages = [
        lookup_landing("seasons", {"season": "2024"}, {"season": "2025"}),
        lookup_landing(
            "circuits", {"circuitId": "ring", "Location": {"country": "Norland"}}
        ),
        lookup_landing("drivers", *drivers),
        lookup_landing("constructors", {"constructorId": "red", "name": "Red"}),
        lookup_landing("status", {"status": "Finished"}, {"status": "Engine"}),
        lookup_landing("races", race(2024, 1), race(2025, 1)),
    ]
    for season, winner, runner_up in ((2024, "ana", "bo"), (2025, "bo", "ana")):
        entries = entry(winner, 1, Q1="1:20.000"), entry(runner_up, 2, Q1="1:21.000")
        pit_stops = [{"driverId": winner, "stop": n, "duration": f"2{n}"} for n in "12"]
        for feed in ("results", "qualifying", "driver_standings"):
            pages.append(fact_landing(feed, season, 1, *entries))
        pages.append(fact_landing("constructor_standings", season, 1, entries[0]))
        pages.append(fact_landing("pit_stops", season, 1, *pit_stops))
    return pages


def result(
    driver: str, position: int | None, number: int = 1, **columns: object
) -> dict:
    """Build a ``raw_results`` or ``raw_qualifying`` row."""
    row = dict(
        season=2000,
        round=number,
        driver_id=driver,
        constructor_id="red",
        position=position,
    )
    return row | columns


def standing_row(driver: str, position: int | None, **columns: object) -> dict:
    return (
        dict(championship="driver", season=2000, driver_id=driver, position=position)
        | columns
    )


def session(session_id: int, session_type: str = "R", **columns: object) -> dict:
    row = dict(
        session_id=session_id, year=2026, round=session_id, session_type=session_type
    )
    return row | columns


def session_result_row(
    driver: str, position: object, session_id: int = 1, **columns: object
) -> dict:
    """Build a ``session_results`` row."""
    return (
        dict(session_id=session_id, driver=driver, position=str(position), team="Red")
        | columns
    )


def lap(driver: str, number: int, time_ms: int | None, **columns: object) -> dict:
    return (
        dict(session_id=1, driver=driver, lap_number=number, lap_time_ms=time_ms)
        | columns
    )


def sample(
    driver: str, time_ms: int, speed: float | None = None, **columns: object
) -> dict:
    """Build a ``car_samples`` or ``position_samples`` row."""
    return (
        dict(session_id=1, driver=driver, session_time_ms=time_ms, speed=speed)
        | columns
    )

"""Feed definitions and parsing for raw JSON pages from the results API.

A *landing* is one fetched version of a file named ``<prefix>__<digest>.json``. The prefix
identifies the feed, and a file's latest landing is its current page.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    expr,
    flatten,
    lit,
    posexplode,
)

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_FILE_PREFIX_SQL = "substring_index(file_name, '__', 1)"
_DRIVER_FIELD = "Driver STRUCT<driverId STRING>"
_CONSTRUCTOR_FIELD = "Constructor STRUCT<constructorId STRING>"


def _string_fields_ddl(*field_names: str) -> str:
    return ", ".join(f"`{name}` STRING" for name in field_names)


def _from_json_sql(json_sql: str, schema: str) -> str:
    """Build a ``from_json`` SQL expression that uses ``_broken`` as the corrupt record column."""
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '_broken')"
    return f"from_json({json_sql}, '{schema}', {options})"


def _bind_once_sql(value_sql: str, alias: str, result_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``alias`` in ``result_sql``."""
    return f"transform(array({value_sql}), {alias} -> {result_sql})[0]"


def _parse_body_strict_sql(
    schema: str, field_path: str, fallback_sql: str = "NULL"
) -> str:
    """Build SQL that extracts ``field_path`` if ``body`` is one JSON value matching the schema.

    ``from_json`` ignores trailing content and returns partial results for malformed input, so the
    body is parsed as the middle element of a three-element array. The outer elements are sentinels
    holding the body's own hash, which the body cannot spoof. They appear at the expected indexes
    only if the body is exactly one complete value. Invalid bodies yield ``fallback_sql``.
    """
    sentinel = """'{"seal":', xxhash64(body), '}'"""
    wrapped = (
        f"""concat('{{"parts":[', {sentinel}, ',', body, ',', {sentinel}, ']}}')"""
    )
    parsed = _from_json_sql(
        wrapped, f"parts ARRAY<STRUCT<seal BIGINT, {schema}>>, _broken STRING"
    )
    sentinels_match = "get(p.parts, 0).seal = xxhash64(body) AND get(p.parts, 2).seal = xxhash64(body)"
    is_valid = f"p._broken IS NULL AND size(p.parts) = 3 AND {sentinels_match}"
    return _bind_once_sql(
        parsed, "p", f"IF({is_valid}, p.parts[1].{field_path}, {fallback_sql})"
    )


_HEADER_SQL = _parse_body_strict_sql(
    f"MRData STRUCT<{_string_fields_ddl('series', 'offset', 'total')}>", "MRData"
)


@dataclass(frozen=True)
class Feed:
    """The file name pattern, JSON path and schema of one feed's items.

    The file prefix is ``stem`` preceded by ``numbers`` numeric parts, as in ``2021_7_pitstops``.
    In a fact feed, each item of ``table.listing`` has a nested array named by ``entries``.
    """

    stem: str
    table: str
    listing: str
    members: str
    numbers: int = 0
    entries: str | None = None
    entry_members: str | None = None

    @property
    def prefix_test(self) -> str:
        return rf"{_FILE_PREFIX_SQL} RLIKE r'\A{'[0-9]+_' * self.numbers}{self.stem}\z'"

    def owns_file(self) -> Column:
        """Match this feed's files. Unlike the regex, ``contains`` is pushed down to Parquet."""
        return expr(f"contains(file_name, '{self.stem}') AND {self.prefix_test}")

    def _page_schema(self, item_type: str) -> str:
        return f"MRData STRUCT<{self.table} STRUCT<{self.listing} ARRAY<{item_type}>>>"

    def _item_schema(self, entry_type: str) -> str:
        return (
            f"{self.members}, {self.entries} ARRAY<{entry_type}>"
            if self.entries
            else self.members
        )

    def _item_from_text(self, json_sql: str) -> str:
        item_sql = _from_json_sql(json_sql, self._item_schema("STRING"))
        if not self.entries:
            return item_sql
        fields_sql = ", ".join(
            f"item.{field.split()[0]}" for field in self.members.split(", ")
        )
        entries_sql = f"transform(item.{self.entries}, e -> {_from_json_sql('e', self.entry_members)})"
        return _bind_once_sql(
            item_sql, "item", f"struct({fields_sql}, {entries_sql} AS {self.entries})"
        )

    def items(self) -> Column:
        """Parse the array of items in ``body``; null if it is missing or the page is unreadable.

        A valid page is parsed once. A single mistyped field would null out its whole array, so a
        readable page that does not match the schema is reparsed with its array elements as strings,
        and the schema is applied to each element separately. Non-object elements have null fields.
        """
        item_type = f"STRUCT<{self._item_schema(f'STRUCT<{self.entry_members}>')}>"
        items_path = f"MRData.{self.table}.{self.listing}"
        raw_items = (
            f"{_from_json_sql('body', self._page_schema('STRING'))}.{items_path}"
        )
        parsed_items = f"CAST(transform({raw_items}, t -> {self._item_from_text('t')}) AS ARRAY<{item_type}>)"
        fallback_sql = f"IF({_HEADER_SQL} IS NULL, NULL, {parsed_items})"
        return expr(
            _parse_body_strict_sql(
                self._page_schema(item_type), items_path, fallback_sql
            )
        )

    def item_count(self) -> Column:
        items = self.items()
        if self.entries:
            items = flatten(array_compact(items.getField(self.entries)))
        return coalesce(array_size(items), lit(0)).cast("bigint")


LOOKUP_FEEDS = {
    "seasons": Feed(
        "seasons", "SeasonTable", "Seasons", _string_fields_ddl("season", "url")
    ),
    "circuits": Feed(
        "circuits",
        "CircuitTable",
        "Circuits",
        f"{_string_fields_ddl('circuitId', 'circuitName', 'url')},"
        f" Location STRUCT<{_string_fields_ddl('locality', 'country', 'lat', 'long')}>",
    ),
    "drivers": Feed(
        "drivers",
        "DriverTable",
        "Drivers",
        f"{_string_fields_ddl('driverId', 'permanentNumber', 'code', 'givenName', 'familyName')},"
        f" {_string_fields_ddl('dateOfBirth', 'nationality', 'url')}",
    ),
    "constructors": Feed(
        "constructors",
        "ConstructorTable",
        "Constructors",
        _string_fields_ddl("constructorId", "name", "nationality", "url"),
    ),
    "status": Feed(
        "status",
        "StatusTable",
        "Status",
        _string_fields_ddl("statusId", "status", "count"),
    ),
    "races": Feed(
        "races",
        "RaceTable",
        "Races",
        f"{_string_fields_ddl('season', 'round', 'raceName', 'date', 'time', 'url')},"
        " Circuit STRUCT<circuitId STRING>",
    ),
}

FACT_FEEDS = {
    "results": Feed(
        "results",
        "RaceTable",
        "Races",
        _string_fields_ddl("season", "round"),
        numbers=1,
        entries="Results",
        entry_members=f"{_DRIVER_FIELD}, {_CONSTRUCTOR_FIELD},"
        f" {_string_fields_ddl('number', 'grid', 'position', 'positionText', 'points', 'laps', 'status')},"
        f" `Time` STRUCT<{_string_fields_ddl('millis')}>,"
        f" FastestLap STRUCT<{_string_fields_ddl('rank', 'lap')}, `Time` STRUCT<{_string_fields_ddl('time')}>>",
    ),
    "qualifying": Feed(
        "qualifying",
        "RaceTable",
        "Races",
        _string_fields_ddl("season", "round"),
        numbers=1,
        entries="QualifyingResults",
        entry_members=f"{_DRIVER_FIELD}, {_CONSTRUCTOR_FIELD}, {_string_fields_ddl('position', 'Q1', 'Q2', 'Q3')}",
    ),
    "pit_stops": Feed(
        "pitstops",
        "RaceTable",
        "Races",
        _string_fields_ddl("round"),
        numbers=2,
        entries="PitStops",
        entry_members=_string_fields_ddl("driverId", "stop", "lap", "time", "duration"),
    ),
    "driver_standings": Feed(
        "driverStandings",
        "StandingsTable",
        "StandingsLists",
        _string_fields_ddl("round"),
        numbers=1,
        entries="DriverStandings",
        entry_members=f"{_DRIVER_FIELD}, Constructors ARRAY<STRING>,"
        f" {_string_fields_ddl('position', 'points', 'wins')}",
    ),
    "constructor_standings": Feed(
        "constructorStandings",
        "StandingsTable",
        "StandingsLists",
        _string_fields_ddl("round"),
        numbers=1,
        entries="ConstructorStandings",
        entry_members=f"{_CONSTRUCTOR_FIELD}, {_string_fields_ddl('position', 'points', 'wins')}",
    ),
}

FEEDS = {**LOOKUP_FEEDS, **FACT_FEEDS}


def belongs_to_feeds(feeds: Iterable[Feed]) -> Column:
    return reduce(operator.or_, (feed.owns_file() for feed in feeds))


def page_prefix() -> Column:
    return expr(_FILE_PREFIX_SQL)


def prefix_number(position: int) -> Column:
    """Extract the season (position 1) or round (position 2) from a fact page's file name."""
    return expr(f"try_cast(split_part(file_name, '_', {position}) AS BIGINT)")


def feed_name() -> Column:
    cases = " ".join(
        f"WHEN {feed.prefix_test} THEN '{name}'" for name, feed in FEEDS.items()
    )
    return expr(f"CASE {cases} ELSE 'unknown' END")


def page_header() -> Column:
    """Return a page's ``series``, ``offset`` and ``total`` as a struct, or null if unreadable.

    A page is readable if its entire body is a JSON object whose ``MRData`` field is an object.
    """
    return expr(_HEADER_SQL)


def is_readable() -> Column:
    return page_header().isNotNull()


def explode_feed_items(pages_df: DataFrame, name: str) -> DataFrame:
    """Explode a feed's readable pages to one row per ``item``, with lineage and index ``place``."""
    feed = FEEDS[name]
    return pages_df.filter(feed.owns_file()).select(
        "file_name",
        "fetched_at",
        "fetch_id",
        posexplode(feed.items()).alias("place", "item"),
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``*.json`` pages as landings, using modification time as ``fetched_at``."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_name, modificationTime) AS fetch_id",
        "_metadata.file_name AS file_name",
        "modificationTime AS fetched_at",
        "string(content) AS body",
    )

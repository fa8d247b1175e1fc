"""Flatten the latest API pages into the eleven raw tables and audit the landed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, when

from chicane.functions.parsing import parse_decimal, parse_integer
from chicane.functions.racing import FIRST_PIT_STOP_SEASON
from chicane.operators.ranking import first_per_group
from chicane.operators.skew import with_group_aggregates
from chicane.sources.pages import (
    FEEDS,
    explode_feed_items,
    feed_name,
    is_readable,
    page_header,
    page_prefix,
    prefix_number,
)

PAGE_SIZE = 100
_PAGES_PER_BLOCK = 100_000

# Lookup rows carry lineage so that dimensions can keep the latest record per id and data quality
# checks can report which file contains an invalid item.
LINEAGE_COLUMNS = ("file_name", "fetched_at", "fetch_id", "place")


def latest_landings(landings: DataFrame) -> DataFrame:
    """Return each file's latest landing, with no fallback to an older one if it is malformed."""
    return first_per_group(
        landings, ["file_name"], [desc("fetched_at"), desc("fetch_id")]
    )


def ingest_seasons(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per season record."""
    return explode_feed_items(pages, "seasons").select(
        parse_integer("item.season").alias("season"), "item.url", *LINEAGE_COLUMNS
    )


def ingest_circuits(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per circuit record, with its location and coordinates."""
    return explode_feed_items(pages, "circuits").select(
        expr("item.circuitId AS circuit_id"),
        expr("item.circuitName AS circuit_name"),
        "item.Location.locality",
        "item.Location.country",
        parse_decimal("item.Location.lat").alias("lat"),
        parse_decimal("item.Location.long").alias("lng"),
        "item.url",
        *LINEAGE_COLUMNS,
    )


def ingest_drivers(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per driver record."""
    return explode_feed_items(pages, "drivers").select(
        expr("item.driverId AS driver_id"),
        parse_integer("item.permanentNumber").alias("permanent_number"),
        "item.code",
        expr("item.givenName AS given_name"),
        expr("item.familyName AS family_name"),
        expr("item.dateOfBirth AS date_of_birth"),
        "item.nationality",
        "item.url",
        *LINEAGE_COLUMNS,
    )


def ingest_constructors(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per constructor record."""
    return explode_feed_items(pages, "constructors").selectExpr(
        "item.constructorId AS constructor_id",
        "item.name",
        "item.nationality",
        "item.url",
        *LINEAGE_COLUMNS,
    )


def ingest_status(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per finishing status record."""
    return explode_feed_items(pages, "status").select(
        parse_integer("item.statusId").alias("status_id"),
        "item.status",
        parse_integer("item.count").alias("count"),
        *LINEAGE_COLUMNS,
    )


def ingest_races(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per race calendar record."""
    return explode_feed_items(pages, "races").select(
        parse_integer("item.season").alias("season"),
        parse_integer("item.round").alias("round"),
        expr("item.raceName AS race_name"),
        expr("item.Circuit.circuitId AS circuit_id"),
        "item.date",
        "item.time",
        "item.url",
        *LINEAGE_COLUMNS,
    )


def _explode_race_entries(pages: DataFrame, feed: str) -> DataFrame:
    """Explode each race's nested array into one row per ``entry``, with its season and round."""
    return explode_feed_items(pages, feed).select(
        parse_integer("item.season").alias("season"),
        parse_integer("item.round").alias("round"),
        expr(f"explode(item.{FEEDS[feed].entries}) AS entry"),
    )


def result_columns() -> list[Column]:
    """Return the typed column expressions for a result ``entry``."""
    return [
        expr("entry.Driver.driverId AS driver_id"),
        expr("entry.Constructor.constructorId AS constructor_id"),
        parse_integer("entry.number").alias("car_number"),
        parse_integer("entry.grid").alias("grid"),
        parse_integer("entry.position").alias("position"),
        expr("entry.positionText AS position_text"),
        parse_decimal("entry.points").alias("points"),
        parse_integer("entry.laps").alias("laps"),
        expr("entry.status AS status"),
        parse_integer("entry.Time.millis").alias("time_millis"),
        parse_integer("entry.FastestLap.rank").alias("fastest_lap_rank"),
        parse_integer("entry.FastestLap.lap").alias("fastest_lap_number"),
        expr("entry.FastestLap.Time.time AS fastest_lap_time"),
    ]


def ingest_results(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per race result, including duplicates and shared drives."""
    return _explode_race_entries(pages, "results").select(
        "season", "round", *result_columns()
    )


def ingest_qualifying(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per qualifying entry, leaving segment times as raw strings."""
    return _explode_race_entries(pages, "qualifying").select(
        "season",
        "round",
        expr("entry.Driver.driverId AS driver_id"),
        expr("entry.Constructor.constructorId AS constructor_id"),
        parse_integer("entry.position").alias("position"),
        expr("entry.Q1 AS q1"),
        expr("entry.Q2 AS q2"),
        expr("entry.Q3 AS q3"),
    )


def ingest_pit_stops(
    pages: DataFrame, races: DataFrame, first_season: int = FIRST_PIT_STOP_SEASON
) -> DataFrame:
    """Flatten pages into one row per pit stop, limited to ``races`` from ``first_season`` onwards.

    The season and round are parsed from the file name.
    """
    stops = explode_feed_items(
        pages.filter(prefix_number(1) >= first_season), "pit_stops"
    ).select(
        prefix_number(1).alias("season"),
        prefix_number(2).alias("round"),
        expr("explode(item.PitStops) AS entry"),
    )
    return stops.select(
        "season",
        "round",
        expr("entry.driverId AS driver_id"),
        parse_integer("entry.stop").alias("stop"),
        parse_integer("entry.lap").alias("lap"),
        expr("entry.time AS time_of_day"),
        parse_decimal("entry.duration").alias("duration_s"),
    ).join(races, ["season", "round"], "left_semi")


def _parse_standings(pages: DataFrame, feed: str, *id_exprs: str) -> DataFrame:
    entries = explode_feed_items(pages, feed).select(
        prefix_number(1).alias("season"),
        parse_integer("item.round").alias("round"),
        expr(f"explode(item.{FEEDS[feed].entries}) AS entry"),
    )
    return entries.select(
        "season",
        "round",
        *map(expr, id_exprs),
        parse_integer("entry.position").alias("position"),
        parse_decimal("entry.points").alias("points"),
        parse_integer("entry.wins").alias("wins"),
    )


def ingest_driver_standings(pages: DataFrame) -> DataFrame:
    """Flatten the published driver standings, using each driver's last listed constructor."""
    return _parse_standings(
        pages,
        "driver_standings",
        "entry.Driver.driverId AS driver_id",
        "from_json(try_element_at(entry.Constructors, -1), 'constructorId STRING').constructorId"
        " AS constructor_id",
    )


def ingest_constructor_standings(pages: DataFrame) -> DataFrame:
    """Flatten the published constructor standings."""
    return _parse_standings(
        pages,
        "constructor_standings",
        "entry.Constructor.constructorId AS constructor_id",
    )


def ingest_standings(pages: DataFrame) -> DataFrame:
    """Union the driver and constructor standings, labelled by ``championship``."""
    drivers = ingest_driver_standings(pages).selectExpr("'driver' AS championship", "*")
    constructors = ingest_constructor_standings(pages).selectExpr(
        "'constructor' AS championship", "*"
    )
    return drivers.unionByName(constructors, allowMissingColumns=True)


def split_standings(standings: DataFrame, championship: str) -> DataFrame:
    """Filter the combined standings to the ``driver`` or ``constructor`` championship."""
    filtered = standings.filter(col("championship") == championship).drop(
        "championship"
    )
    return filtered if championship == "driver" else filtered.drop("driver_id")


def index_pages(landings: DataFrame) -> DataFrame:
    """Return one row per landing, with its feed, season, state and item count.

    Page bodies are parsed before the shuffle, so that only a few small columns are shuffled.
    """
    item_count = coalesce(
        *(when(f.owns_file(), f.item_count()) for f in FEEDS.values())
    )
    fact_feeds = [name for name, feed in FEEDS.items() if feed.entries]
    parsed = landings.withColumns(
        {"feed": feed_name(), "readable": is_readable()}
    ).select(
        "fetch_id",
        "file_name",
        "fetched_at",
        "feed",
        "readable",
        when(col("feed").isin(fact_feeds), prefix_number(1)).alias("season"),
        when(col("readable"), item_count).alias("items"),
    )
    latest_id = expr("max(struct(fetched_at, fetch_id)).fetch_id AS latest_id")
    return with_group_aggregates(
        parsed, ["file_name"], ["fetch_id"], latest_id
    ).selectExpr(
        "fetch_id",
        "feed",
        "season",
        """CASE WHEN fetch_id <> latest_id THEN 'superseded'
                WHEN readable THEN 'current'
                ELSE 'unreadable' END AS state""",
        "IF(fetch_id = latest_id, items, NULL) AS item_count",
    )


def missing_pages(landings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find pages that are expected from each collection's reported total but missing or malformed.

    Offsets are generated in blocks so that a very large collection is distributed across tasks.
    """
    collection_key = ["prefix", "series"]
    headers = latest_landings(landings).select(
        page_prefix().alias("prefix"), page_header().alias("header")
    )
    landed_pages = headers.select(
        "prefix",
        expr("coalesce(header.series, '') AS series"),
        parse_integer("header.offset").alias("page_offset"),
        parse_integer("header.total").alias("total"),
    )
    block_size = page_size * _PAGES_PER_BLOCK
    offsets_expr = (
        f"sequence(start, start + least(total - start, {block_size}) - 1, {page_size})"
    )
    expected_pages = (
        landed_pages.groupBy(*collection_key)
        .agg(expr("max(total) AS total"))
        .filter("total > 0")
        .selectExpr("*", f"explode(sequence(0, total - 1, {block_size})) AS start")
        .repartition(*collection_key, "start")
        .selectExpr(*collection_key, f"explode({offsets_expr}) AS page_offset", "total")
    )
    return expected_pages.join(
        landed_pages, [*collection_key, "page_offset"], "left_anti"
    ).selectExpr("*", f"least({page_size}, total - page_offset) AS missing_items")

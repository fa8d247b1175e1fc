"""Load landed pages into the raw layer: six lookup tables and five facts partitioned by season.

Every table is rebuilt from the pages alone, so an interrupted load can be recovered by rerunning
it. Each load also records which seasons each current page covers, so that a refresh only has to
read new pages and pages for the season being refreshed.
"""

from __future__ import annotations

import datetime
import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    timestamp_micros,
    transform,
    when,
)

from chicane.functions.racing import FIRST_SEASON
from chicane.operators.frames import union_all
from chicane.operators.ingest import index_pages, latest_landings
from chicane.operators.skew import lookup_join
from chicane.plans.models import Warehouse
from chicane.plans.parallel import map_parallel
from chicane.sources.files import materialize_with_metric
from chicane.sources.pages import (
    FACT_FEEDS,
    FEEDS,
    LOOKUP_FEEDS,
    feed_name,
    is_readable,
    prefix_number,
)
from chicane.sources.store import TableStore

log = logging.getLogger(__name__)

QUARANTINE = "unreadable_pages"
PAGE_INDEX = "page_index"
PAGE_SEASONS = "page_seasons"
SEASON_PARTITION = ["season"]

_LANDING_METADATA_COLUMNS = ["fetch_id", "file_name", "fetched_at"]
_LANDING_COLUMNS = [*_LANDING_METADATA_COLUMNS, "body"]
_RANGE_FILTER_EXPRS = ["file_name", "fetch_id", "unix_micros(fetched_at)"]
_REFRESHES = "refreshes"


def current_year() -> int:
    return datetime.date.today().year


class Seasons(NamedTuple):
    """An inclusive range of seasons."""

    first: int
    last: int

    @classmethod
    def parse(cls, text: str) -> Seasons:
        """Parse ``2026``, ``2018:2026``, ``2018:`` or ``:1999``.

        An omitted start defaults to 1950 and an omitted end to the current year.
        """
        first, colon, last = (part.strip() for part in text.partition(":"))
        if not colon:
            return cls(int(first), int(first))
        seasons = cls(int(first or FIRST_SEASON), int(last or current_year()))
        if seasons.first > seasons.last:
            raise ValueError(f"The range {text} holds no season.")
        return seasons

    def hold(self, season: Column) -> Column:
        return season.between(self.first, self.last)


def _extract_page_seasons() -> Column:
    """Extract the seasons from a page's file name and body.

    Returns null if the file name has no season, as with lookup pages. A result belongs to the
    season stated in the page body, so the file name alone is not sufficient.
    """
    matches = F.expr(
        r"""regexp_extract_all(body, r'"season"\s*:\s*"? *([+-]?[0-9]+)')"""
    )
    body_seasons = coalesce(
        transform(matches, lambda season: season.try_cast("bigint")), array()
    )
    return when(
        prefix_number(1).isNotNull(), array_union(array(prefix_number(1)), body_seasons)
    )


def _is_relevant_to_seasons(seasons: Seasons) -> Column:
    return isnull("seasons") | exists(array_compact("seasons"), seasons.hold)


def select_landings_to_parse(
    landings: DataFrame, page_seasons: DataFrame, seasons: Seasons
) -> DataFrame:
    """Return current pages that may affect ``seasons`` or are not yet in ``page_seasons``.

    Pages are selected from metadata alone. The scan that reads their bodies is then filtered on
    file name, fetch ID and fetch time, with one set of min/max ranges per season in the file names.
    """
    latest_df = latest_landings(landings.select(*_LANDING_METADATA_COLUMNS)).join(
        page_seasons, _LANDING_METADATA_COLUMNS, "left"
    )
    selected = materialize_with_metric(
        latest_df.filter(_is_relevant_to_seasons(seasons)).select(
            *_LANDING_METADATA_COLUMNS
        )
    )
    # Collect timestamps as epoch microseconds to avoid time zone shifts in the Python round trip.
    bound_exprs = [
        f"{agg}({expr})" for expr in _RANGE_FILTER_EXPRS for agg in ("min", "max")
    ]
    name_filter = full_filter = lit(False)
    for _, *bounds in (
        selected.rows.groupBy(prefix_number(1)).agg(*map(F.expr, bound_exprs)).collect()
    ):
        in_name_range = col("file_name").between(*bounds[:2])
        in_time_range = col("fetched_at").between(
            *(timestamp_micros(lit(micros)) for micros in bounds[4:])
        )
        name_filter |= in_name_range
        full_filter |= (
            in_name_range & col("fetch_id").between(*bounds[2:4]) & in_time_range
        )
    # A separate filter on file name enables file pruning when the source is a directory of pages.
    candidates_df = landings.filter(name_filter).filter(full_filter)
    return lookup_join(candidates_df, selected, _LANDING_METADATA_COLUMNS, ["fetch_id"])


def _partition_pages_by_feed(landings: DataFrame, seasons: Seasons) -> DataFrame:
    """Write current pages partitioned by ``tray``: one partition per feed, one for unreadable pages.

    The landings are scanned and shuffled once, and each raw table then reads only its partition.
    Pages from other seasons are kept with a null body and ``tray``, as they still supersede older
    versions.
    """
    pages_df = landings.withColumn("seasons", _extract_page_seasons())
    pages_df = pages_df.withColumn(
        "body", when(_is_relevant_to_seasons(seasons), col("body"))
    )
    partition_col = when(
        _is_relevant_to_seasons(seasons),
        when(is_readable(), feed_name()).otherwise(QUARANTINE),
    )
    latest_df = latest_landings(pages_df).select(
        *_LANDING_COLUMNS, "seasons", partition_col.alias("tray")
    )
    scratch = TableStore.scratch(landings.sparkSession, "pages")
    scratch.replace("pages", latest_df, ["tray"], rebalance=False)
    return scratch.read("pages")


def _overwrite_rows_for_files(
    store: TableStore, name: str, df: DataFrame, processed_files: DataFrame
) -> None:
    """Replace a table's rows for ``processed_files`` with ``df``, preserving all other rows."""
    if store.exists(name):
        df = (
            store.read(name)
            .join(processed_files, "file_name", "left_anti")
            .unionByName(df)
        )
    store.replace(
        name,
        df.select(
            *_LANDING_METADATA_COLUMNS,
            *(c for c in df.columns if c not in _LANDING_METADATA_COLUMNS),
        ),
    )


def _quarantine_pages(
    unreadable_df: DataFrame, processed_files: DataFrame, store: TableStore
) -> None:
    _overwrite_rows_for_files(
        store, QUARANTINE, unreadable_df.select(*_LANDING_COLUMNS), processed_files
    )
    if count := store.read(QUARANTINE).count():
        log.warning(
            "%d unreadable pages are set aside in %s", count, store.path(QUARANTINE)
        )


def _load(
    landings: DataFrame,
    store: TableStore,
    seasons: Seasons,
    write_fact: Callable[[str, DataFrame, list[str]], None],
) -> None:
    pages = _partition_pages_by_feed(landings, seasons)

    def read_partition(name: str) -> DataFrame:
        return pages.filter(f"tray = '{name}'")

    def parse_feed(feed: str) -> DataFrame:
        inputs = Warehouse(
            {
                "pages": lambda: read_partition(feed),
                "races": lambda: parse_feed("races"),
            }
        )
        return inputs.derive(feed)

    def load_table(name: str) -> None:
        if name in FACT_FEEDS:
            write_fact(
                name,
                parse_feed(name).filter(seasons.hold(col("season"))),
                SEASON_PARTITION,
            )
        elif name in LOOKUP_FEEDS:
            store.replace_unless_empty(name, parse_feed(name))
        elif name == QUARANTINE:
            _quarantine_pages(
                read_partition(QUARANTINE), pages.filter("tray IS NOT NULL"), store
            )
        else:
            _overwrite_rows_for_files(
                store, name, pages.select(*_LANDING_METADATA_COLUMNS, "seasons"), pages
            )

    map_parallel(
        store.spark, [*FACT_FEEDS, *LOOKUP_FEEDS, QUARANTINE, PAGE_SEASONS], load_table
    )


def backfill(landings: DataFrame, store: TableStore, seasons: Seasons) -> None:
    """Overwrite the raw tables with the lookups and the facts for the given seasons.

    An empty feed leaves its table unchanged. Unreadable pages are written to ``unreadable_pages``.
    """
    _load(landings, store, seasons, store.replace_unless_empty)


def refresh_season(
    landings: DataFrame, store: TableStore, season: int | None = None
) -> None:
    """Overwrite one season's partition in each fact table and fully reload the lookup tables.

    ``season`` defaults to the current year. Other seasons' files are untouched and their unreadable
    pages stay quarantined. A feed with no rows for the season keeps its existing data.
    """
    season = current_year() if season is None else season
    seasons = Seasons(season, season)
    if store.exists(PAGE_SEASONS):
        landings = select_landings_to_parse(landings, store.read(PAGE_SEASONS), seasons)

    def overwrite_season(name: str, df: DataFrame, partition_by: list[str]) -> None:
        # Record the new load ID first, so an interruption cannot leave new rows under the old ID.
        refresh_ids = store.read_note(name, _REFRESHES) or {}
        store.write_note(
            name, _REFRESHES, {**refresh_ids, str(season): uuid.uuid4().hex}
        )
        store.replace_partitions(name, df, partition_by)

    _load(landings, store, seasons, overwrite_season)


def get_season_load_ids(store: TableStore, name: str) -> dict[str, str] | None:
    """Return the latest load ID per season of a raw fact, or None if another job wrote the table."""
    version = store.version(name)
    seasons = store.partitions(name, *SEASON_PARTITION)
    if version is None or seasons is None:
        return None
    refresh_ids = store.read_note(name, _REFRESHES) or {}
    return {season: refresh_ids.get(season, version) for season in seasons}


def scan_pages(landings: DataFrame, store: TableStore) -> DataFrame:
    """Write and return the index of all landings, and quarantine unreadable current pages."""
    index_df = store.keep(PAGE_INDEX, index_pages(landings))
    unreadable_df = landings.join(
        index_df.filter("state = 'unreadable'"), "fetch_id", "left_semi"
    )
    _quarantine_pages(unreadable_df, landings, store)
    return index_df


def table_sizes(store: TableStore) -> DataFrame:
    """Return the row count of each stored raw table and, for facts, the number of seasons."""

    def summarize_table(name: str) -> DataFrame:
        season_count_expr = (
            "size(collect_set(season))" if name in FACT_FEEDS else "NULL"
        )
        return store.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"bigint({season_count_expr}) AS seasons_loaded",
        )

    return union_all(map_parallel(store.spark, FEEDS, summarize_table).values())


def season_sizes(store: TableStore) -> DataFrame:
    """Return the row count, contender count and last round per season of each stored fact table."""

    def read_fact(name: str) -> DataFrame:
        contender_col = (
            "constructor_id" if name == "constructor_standings" else "driver_id"
        )
        return store.read(name).selectExpr(
            f"'{name}' AS table_name",
            "season",
            "round",
            f"{contender_col} AS contender",
        )

    return (
        union_all(map_parallel(store.spark, FACT_FEEDS, read_fact).values())
        .groupBy("table_name", "season")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT contender) AS contenders"),
            F.expr("max(round) AS last_round"),
        )
    )

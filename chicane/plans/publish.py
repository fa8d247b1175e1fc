"""Export the marts as Parquet, serve leaderboards from the exports, and run the full pipeline."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.racing import LAPPED_STATUS_PATTERN
from chicane.operators import marts
from chicane.operators.frames import union_all
from chicane.plans import raw_layer
from chicane.plans.models import MARTS, Warehouse
from chicane.plans.parallel import map_parallel
from chicane.plans.raw_layer import Seasons
from chicane.plans.warehouse import build_warehouse
from chicane.sources.store import TableStore
from chicane.sources.tables import empty_table

log = logging.getLogger(__name__)

# The key, label and race count columns of each mart.
_MART_LISTING_COLUMNS = {
    "mart_driver_career": ("driver_id", "full_name", "race_entries"),
    "mart_constructor_career": ("constructor_id", "constructor_name", "races_entered"),
    "mart_season_summary": ("season_year", "champion_driver", "races"),
}

_LEADERBOARDS = {
    "mart_driver_career": (marts.top_drivers_by_wins, marts.top_drivers_by_titles),
    "mart_constructor_career": (marts.top_constructors,),
}


@dataclass(frozen=True)
class Stores:
    """Table stores for the raw layer, the star schema and the exports."""

    raw: TableStore
    star: TableStore
    exports: TableStore

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Stores]:
        """Yield empty temporary stores.

        Their files last until the application ends, and the catalog until the ``with`` block exits.
        """
        with TableStore.scratch_catalog(spark, "star") as star:
            yield cls(
                TableStore.scratch(spark, "raw"),
                star,
                TableStore.scratch(spark, "exports"),
            )


def export_marts(
    star: TableStore, exports: TableStore, names: Sequence[str] = tuple(MARTS)
) -> dict[str, int]:
    """Copy stored tables to the export store and return the row count per table.

    No export is replaced until all are written, so a failed write keeps all the previous exports.
    """
    tables = {name: star.read(name) for name in names}
    map_parallel(star.spark, tables, lambda name: exports.draft(name, tables[name]))
    exports.publish(*tables)
    counts = map_parallel(star.spark, tables, lambda name: exports.read(name).count())
    for name, count in counts.items():
        log.info("Exported %d rows to %s", count, exports.path(name))
    return counts


def list_export_contents(exports: TableStore) -> DataFrame:
    """List the key, label and race count of every row in the three exported marts."""
    return union_all(
        exports.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"string({key_col}) AS entity",
            f"{label_col} AS label",
            f"{races_col} AS races",
        )
        for name, (key_col, label_col, races_col) in _MART_LISTING_COLUMNS.items()
    )


def all_time_leaders(
    exports: TableStore, top_n: int = marts.LEADERBOARD_SIZE
) -> DataFrame:
    """Build the three leaderboards from the exports alone. A missing export contributes no rows."""
    leaderboards = [
        build_fn(exports.read(name), top_n)
        for name, build_fns in _LEADERBOARDS.items()
        if exports.exists(name)
        for build_fn in build_fns
    ]
    return (
        union_all(leaderboards)
        if leaderboards
        else empty_table(exports.spark, marts.LEADERBOARD_SCHEMA)
    )


def _build_and_export(
    status_groups: DataFrame,
    stores: Stores,
    keep_going: bool,
    lapped_pattern: str,
    incremental: bool,
) -> None:
    warehouse = Warehouse.of_stores(stores.raw, lapped=lapped_pattern)
    warehouse["status_groups"] = status_groups
    build_warehouse(warehouse, stores.star, keep_going, incremental)
    export_marts(stores.star, stores.exports)


def full_rebuild(
    landings: DataFrame,
    status_groups: DataFrame,
    stores: Stores,
    seasons: Seasons,
    keep_going: bool = False,
    lapped_pattern: str = LAPPED_STATUS_PATTERN,
) -> None:
    """Backfill the raw layer, build and validate the warehouse, and export the marts.

    Unless ``keep_going`` is set, a failed check stops the export.
    """
    raw_layer.backfill(landings, stores.raw, seasons)
    _build_and_export(
        status_groups, stores, keep_going, lapped_pattern, incremental=False
    )


def weekly_refresh(
    landings: DataFrame,
    status_groups: DataFrame,
    stores: Stores,
    season: int | None = None,
    keep_going: bool = False,
    lapped_pattern: str = LAPPED_STATUS_PATTERN,
) -> None:
    """Refresh one season, incrementally update and validate the warehouse, and export the marts.

    Unless ``keep_going`` is set, a failed check leaves the previous exports in place. Afterwards
    :func:`chicane.plans.incremental.summarise_fact_changes` reports which seasons were rewritten.
    """
    raw_layer.refresh_season(landings, stores.raw, season)
    _build_and_export(
        status_groups, stores, keep_going, lapped_pattern, incremental=True
    )

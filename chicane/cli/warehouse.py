"""Subcommands that load, build, check, export and query the warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from chicane.cli.arguments import Subparsers, add_command, list_of
from chicane.functions.racing import LAPPED_STATUS_PATTERN
from chicane.operators.ingest import missing_pages
from chicane.operators.measures import MEASURES, slice_measures
from chicane.plans import amendments, publish, quarantine, raw_layer
from chicane.plans.incremental import summarise_fact_changes
from chicane.plans.models import MARTS, Warehouse
from chicane.plans.raw_layer import Seasons
from chicane.plans.warehouse import (
    QUALITY_REPORT_TABLE,
    build_warehouse,
    check_warehouse,
    profile_keys,
)
from chicane.sources.csv_files import read_status_groups
from chicane.sources.pages import read_page_files
from chicane.sources.schemas import INPUT_SCHEMAS
from chicane.sources.store import TableStore


def _get_layer_store(spark: SparkSession, args: Namespace, layer: str) -> TableStore:
    path = None if args.target == "catalog" else f"{args.store}/{layer}"
    namespace = None if args.target == "folders" else f"{args.namespace}_{layer}"
    return TableStore(spark, path, namespace)


def _get_export_store(spark: SparkSession, args: Namespace) -> TableStore:
    return TableStore(spark, f"{args.store}/exports")


def _get_publish_stores(spark: SparkSession, args: Namespace) -> publish.Stores:
    raw_store = _get_layer_store(spark, args, "raw")
    star_store = _get_layer_store(spark, args, "star")
    return publish.Stores(raw_store, star_store, _get_export_store(spark, args))


def _read_landed_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.page_files:
        return read_page_files(spark, args.page_files)
    return spark.read.schema(INPUT_SCHEMAS["api_pages"]).parquet(args.pages)


def _load_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse.of_stores(
        _get_layer_store(spark, args, "raw"), lapped=args.lapped
    )
    warehouse["status_groups"] = read_status_groups(spark, args.status_groups)
    return warehouse


def scan_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index the landed API pages, quarantine malformed ones and list the missing ones."""
    raw_store = _get_layer_store(spark, args, "raw")
    pages_df = _read_landed_pages(spark, args)
    raw_layer.scan_pages(pages_df, raw_store)
    return raw_store.keep("missing_pages", missing_pages(pages_df))


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the lookups and a range of seasons into the raw tables."""
    raw_store = _get_layer_store(spark, args, "raw")
    raw_layer.backfill(_read_landed_pages(spark, args), raw_store, args.seasons)
    return raw_layer.table_sizes(raw_store)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one season in the raw fact tables and reload the lookups."""
    raw_store = _get_layer_store(spark, args, "raw")
    raw_layer.refresh_season(_read_landed_pages(spark, args), raw_store, args.season)
    return raw_layer.table_sizes(raw_store)


def merge_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge landed results into the staging table, seeded from raw, and log each change."""
    raw_store = _get_layer_store(spark, args, "raw")
    staging_store = _get_layer_store(spark, args, "staged")
    if raw_store.exists("results") and not staging_store.exists(
        amendments.STAGED_RESULTS
    ):
        amendments.stage_results(raw_store.read("results"), staging_store)
    changes_df = amendments.merge_amended_results(
        _read_landed_pages(spark, args), staging_store
    )
    return changes_df.groupBy("season_year", "change_type").count()


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and validate the dimensions, facts and marts from the raw tables."""
    warehouse = _load_warehouse(spark, args)
    build_warehouse(
        warehouse,
        _get_layer_store(spark, args, "star"),
        args.keep_going,
        args.incremental,
    )
    return profile_keys(warehouse)


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run data quality checks on the stored warehouse without rebuilding it."""
    star_store = _get_layer_store(spark, args, "star")
    check_warehouse(
        Warehouse.of_stores(_get_layer_store(spark, args, "raw"), star_store),
        star_store,
    )
    return star_store.read(QUALITY_REPORT_TABLE).groupBy("outcome").count()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export stored tables to Parquet."""
    publish.export_marts(
        _get_layer_store(spark, args, "star"),
        _get_export_store(spark, args),
        args.tables,
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Backfill, build, check and export in one run."""
    inputs = _read_landed_pages(spark, args), read_status_groups(
        spark, args.status_groups
    )
    publish.full_rebuild(
        *inputs,
        _get_publish_stores(spark, args),
        args.seasons,
        args.keep_going,
        args.lapped,
    )


def weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh one season, update the warehouse, check, export and show what was rewritten."""
    inputs = _read_landed_pages(spark, args), read_status_groups(
        spark, args.status_groups
    )
    stores = _get_publish_stores(spark, args)
    publish.weekly_refresh(*inputs, stores, args.season, args.keep_going, args.lapped)
    return summarise_fact_changes(stores.star).filter("rewritten")


def publish_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine rows that fail data quality checks, and export marts built from the rest."""
    clean_store = _get_layer_store(spark, args, "clean")
    quarantine_store = _get_layer_store(spark, args, "quarantine")
    quarantine.quarantine_and_publish(
        _load_warehouse(spark, args),
        clean_store,
        quarantine_store,
        _get_export_store(spark, args),
    )
    return (
        quarantine.quarantined_keys(quarantine_store)
        .groupBy("table_name", "reason")
        .sum("row_count")
    )


def leaders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the all-time leaderboards from the exports."""
    return publish.all_time_leaders(_get_export_store(spark, args))


def measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate dashboard measures on the stored warehouse."""
    warehouse = Warehouse.of_stores(
        _get_layer_store(spark, args, "raw"), _get_layer_store(spark, args, "star")
    )
    filters = {
        dimension: " AND ".join(
            f"({condition})" for name, condition in args.where if name == dimension
        )
        for dimension, _ in args.where
    }
    measures_df = slice_measures(warehouse, args.measures, args.by, filters)
    return (
        _get_export_store(spark, args).keep(args.export_as, measures_df)
        if args.export_as
        else measures_df
    )


def add_commands(subparsers: Subparsers) -> None:
    ingest_handlers = (scan_pages, backfill, refresh, merge_results, rebuild, weekly)
    parsers = {
        handler: add_command(subparsers, handler)
        for handler in (
            *ingest_handlers,
            build,
            publish_clean,
            check,
            export,
            leaders,
            measures,
        )
    }
    for parser in parsers.values():
        parser.add_argument(
            "--store", required=True, help="folder of the tables and exports"
        )
        parser.add_argument(
            "--target",
            choices=["folders", "catalog", "both"],
            default="both",
            help="keep tables as folders, as catalog tables or as both (the default)",
        )
        parser.add_argument(
            "--namespace", default="chicane", help="prefix of catalog namespaces"
        )
    for handler in ingest_handlers:
        source_group = parsers[handler].add_mutually_exclusive_group(required=True)
        source_group.add_argument("--pages", help="Parquet table of landings")
        source_group.add_argument("--page-files", help="folder of JSON pages")
    for handler in (backfill, rebuild):
        parsers[handler].add_argument(
            "--seasons",
            type=Seasons.parse,
            default=":",
            help="such as 2026, 2018: or 1950:1999",
        )
    for handler in (refresh, weekly):
        parsers[handler].add_argument("--season", type=int, help="by default this year")
    for handler in (build, rebuild, weekly, publish_clean):
        parsers[handler].add_argument(
            "--status-groups", required=True, help="CSV file with a header"
        )
        parsers[handler].add_argument(
            "--lapped",
            default=LAPPED_STATUS_PATTERN,
            help="regular expression for the statuses of lapped cars",
        )
    for handler in (build, rebuild, weekly):
        parsers[handler].add_argument(
            "--keep-going",
            action="store_true",
            help="report failed checks but do not stop",
        )
    parsers[build].add_argument(
        "--incremental",
        action="store_true",
        help="rewrite only the seasons that changed",
    )
    parsers[export].add_argument(
        "--tables",
        type=list_of(str),
        default=list(MARTS),
        help="by default the three marts",
    )
    measures_parser = parsers[measures]
    measures_parser.add_argument(
        "--measures", type=list_of(str), default=list(MEASURES), help="default all"
    )
    measures_parser.add_argument(
        "--by", type=list_of(str), default=[], help="such as dim_season.era"
    )
    measures_parser.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("DIMENSION", "CONDITION"),
    )
    measures_parser.add_argument(
        "--export-as", metavar="NAME", help="also keep the rows as an export"
    )

"""Build the star schema from the raw layer and run data quality checks on it."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from chicane.operators.checks import ALL_CHECKS, PRIMARY_KEYS, ChampionRule, Check
from chicane.operators.frames import union_all
from chicane.operators.quality import (
    CHECK_KEY,
    build_check_catalog,
    quality_report,
    aggregate_checks,
)
from chicane.operators.staging import apply_and_rebuild_keys
from chicane.plans.incremental import update_fact_table
from chicane.plans.models import (
    DIMENSIONS,
    FACTS,
    MARTS,
    STAGING,
    STAR,
    Warehouse,
    upstream_of,
)
from chicane.plans.parallel import map_parallel
from chicane.sources.files import written
from chicane.sources.pages import LOOKUP_FEEDS, belongs_to_feeds
from chicane.sources.store import TableStore

log = logging.getLogger(__name__)

QUALITY_REPORT_TABLE = "quality_report"

# Tables in a layer depend only on earlier layers, so they are written in parallel.
LAYERS = (
    [name for name in DIMENSIONS if name != "dim_race"],
    ["dim_race"],
    list(FACTS),
    list(MARTS),
)


class ChecksFailed(Exception):
    """Raised when checks with severity ``error`` fail. See the stored quality report for details."""

    def __init__(self, failed: Sequence[Row], skipped: Sequence[str] = ()) -> None:
        self.failed = list(failed)
        self.skipped = list(skipped)
        check_names = ", ".join(
            f"{c.table_name}.{c.subject} ({c.check_kind})" for c in failed
        )
        skipped_suffix = f"; skipped {', '.join(skipped)}" if skipped else ""
        super().__init__(f"{len(failed)} checks failed: {check_names}{skipped_suffix}")


def create_staging_views(spark: SparkSession, tables: Warehouse) -> None:
    """Register the eleven staging tables as ``stg_*`` temporary views."""
    map_parallel(
        spark, STAGING, lambda name: tables[name].createOrReplaceTempView(name)
    )


def store_tables(
    tables: Warehouse,
    store: TableStore,
    names: Sequence[str],
    incremental: bool = False,
) -> None:
    """Write tables in parallel. Tables derived afterwards read from the stored copies."""

    def write_table(name: str) -> DataFrame:
        if name in FACTS:
            update_fact_table(tables, store, name, incremental)
        else:
            store.replace(name, tables.derive(name))
        return store.read(name)

    for name, stored_df in map_parallel(store.spark, names, write_table).items():
        tables[name] = stored_df


def materialize_tables(
    spark: SparkSession,
    tables: Warehouse,
    *layers: Collection[str],
    staged: Collection[str] = ("stg_results",),
) -> None:
    """Materialize an unpersisted warehouse's expensive tables to scratch before repeated reads.

    Writes the lookup pages (in a single scan of the landings) and the ``staged`` tables, then each
    of the ``layers`` in order. Omit any staging table that is read only once.
    """

    def materialize(name: str) -> None:
        df = tables[name]
        tables[name] = (
            apply_and_rebuild_keys(df, written) if name in STAGING else written(df)
        )

    tables["pages"] = tables["pages"].filter(belongs_to_feeds(LOOKUP_FEEDS.values()))
    for layer in (["pages", *staged], *layers):
        map_parallel(spark, layer, materialize)


def run_checks(
    spark: SparkSession, tables: Warehouse, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return the quality report.

    The check aggregates are computed in one scan per table and partitioned by check kind.
    """
    aggregates_df = None
    if row_checks := [check for check in checks if not isinstance(check, ChampionRule)]:
        scratch = TableStore.scratch(spark, "checks")
        scratch.replace(
            "tally",
            aggregate_checks(tables, row_checks),
            ["check_kind"],
            rebalance=False,
        )
        aggregates_df = scratch.read("tally")
    return written(quality_report(tables, checks, aggregates_df))


def _collect_failed_checks(report: DataFrame) -> list[Row]:
    """Collect the failed checks. This is safe because the report has only one row per check."""
    return sorted(report.filter("outcome = 'fail'").collect())


def _build_while_checks_pass(
    tables: Warehouse, store: TableStore, checks: Sequence[Check], incremental: bool
) -> None:
    """Build and check each layer in turn, skipping tables downstream of a failed table."""
    pending_checks, unbuilt_tables = list(checks), set(STAR)
    reports: list[DataFrame] = []
    failed_checks: list[Row] = []
    for layer in ([], *LAYERS):
        failed_tables = {check.table_name for check in failed_checks}
        buildable_tables = [
            name for name in layer if not upstream_of(name) & failed_tables
        ]
        store_tables(tables, store, buildable_tables, incremental)
        unbuilt_tables -= set(buildable_tables)
        ready_checks = [
            check for check in pending_checks if unbuilt_tables.isdisjoint(check.reads)
        ]
        pending_checks = [
            check for check in pending_checks if check not in ready_checks
        ]
        if ready_checks:
            reports.append(run_checks(store.spark, tables, ready_checks))
            failed_checks += _collect_failed_checks(reports[-1])
    if pending_checks:
        skipped_df = build_check_catalog(store.spark, pending_checks)
        reports.append(skipped_df.selectExpr(*CHECK_KEY, "'skipped' AS outcome"))
    store.replace(QUALITY_REPORT_TABLE, union_all(reports))
    if failed_checks:
        raise ChecksFailed(failed_checks, sorted(unbuilt_tables))


def build_warehouse(
    tables: Warehouse,
    store: TableStore,
    keep_going: bool = False,
    incremental: bool = False,
    checks: Sequence[Check] = ALL_CHECKS,
) -> None:
    """Write the dimensions, facts and marts, run the checks and write the ``quality_report``.

    By default, tables downstream of a failed check are skipped, leaving their stored versions
    unchanged, and :class:`ChecksFailed` is raised at the end. With ``keep_going``, every table is
    built and failures are only reported. With ``incremental``, facts are rewritten only for
    seasons whose inputs changed.
    """
    create_staging_views(store.spark, tables)
    if not keep_going:
        _build_while_checks_pass(tables, store, checks, incremental)
        return
    for layer in LAYERS:
        store_tables(tables, store, layer, incremental)
    try:
        check_warehouse(tables, store, checks)
    except ChecksFailed as exc:
        log.warning(
            "%d checks failed; see %s",
            len(exc.failed),
            store.path(QUALITY_REPORT_TABLE),
        )


def check_warehouse(
    tables: Warehouse, store: TableStore, checks: Sequence[Check] = ALL_CHECKS
) -> None:
    """Run the checks, write the report and raise :class:`ChecksFailed` on failures (not warnings)."""
    failed_checks = _collect_failed_checks(
        store.keep(QUALITY_REPORT_TABLE, run_checks(store.spark, tables, checks))
    )
    if failed_checks:
        raise ChecksFailed(failed_checks)


def profile_keys(tables: Warehouse) -> DataFrame:
    """Return each star schema table's row count and its primary key's cardinality, min and max."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
            f"min(string({key})) AS least_key",
            f"max(string({key})) AS greatest_key",
        )
        for name, key in PRIMARY_KEYS.items()
    )

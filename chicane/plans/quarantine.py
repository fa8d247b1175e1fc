"""Quarantine rows that fail data quality checks and publish marts built from the valid rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.functions.keys import NULL_MARKER
from chicane.operators.checks import ALL_CHECKS, PRIMARY_KEYS
from chicane.operators.facts import NATURAL_KEYS, partition_by_season
from chicane.operators.frames import union_all
from chicane.operators.screening import validate_rows
from chicane.operators.staging import apply_and_rebuild_keys
from chicane.plans.incremental import SEASON_YEAR_PARTITION
from chicane.plans.models import DIMENSIONS, FACTS, MARTS, STAGING, STAR, Warehouse
from chicane.plans.parallel import map_parallel
from chicane.plans.publish import export_marts
from chicane.plans.warehouse import LAYERS, ChecksFailed, check_warehouse, store_tables
from chicane.sources.files import written
from chicane.sources.store import TableStore

log = logging.getLogger(__name__)

# Excludes results, which join to the calendar, and the two standings, which may share a raw table.
_ROW_WISE_FACTS = ("fct_qualifying", "fct_pit_stops")


def _materialize_fact_if_needed(tables: Warehouse, name: str) -> DataFrame:
    """Return a fact table with its natural keys, materialized to scratch storage if needed.

    A fact derived row by row from its own files is not materialized: validating it in place reads
    only the columns that each step needs.
    """
    validate_in_place = name in _ROW_WISE_FACTS and tables.reads(
        STAGING[FACTS[name][1]][1]
    )
    fact_df = tables.derive(name, ids=True)
    return fact_df if validate_in_place else apply_and_rebuild_keys(fact_df, written)


def quarantine_and_publish(
    tables: Warehouse,
    clean_store: TableStore,
    quarantine_store: TableStore,
    export_store: TableStore,
) -> None:
    """Split each dimension and fact into valid and quarantined rows, then export the clean marts.

    Tables are validated after the tables they reference, so quarantining a row cascades to its
    dependent rows. A mart that still fails a check is logged but exported anyway. Every table is
    fully overwritten, so an interrupted run can be recovered by rerunning the job.
    """
    clean_tables = Warehouse({})

    def split_table(name: str) -> None:
        tables[name] = written(tables[name])
        validated_df = validate_rows(name, tables[name], clean_tables)
        quarantine_store.replace(name, validated_df.filter("reason IS NOT NULL"))
        valid_df = validated_df.filter("reason IS NULL").drop("reason")
        clean_store.replace(
            name, valid_df, SEASON_YEAR_PARTITION if name in FACTS else ()
        )

    def split_derived_fact(name: str) -> None:
        """Derive and split a fact, carrying its natural keys in place of its surrogate keys."""
        fact_df = _materialize_fact_if_needed(tables, name)
        # Normalize nulls so that natural keys with the same surrogate key count as duplicates.
        fact_df = fact_df.fillna(
            NULL_MARKER, [c for c in NATURAL_KEYS if c in fact_df.columns]
        )
        validated_df = validate_rows(name, fact_df, clean_tables)
        quarantine_store.replace(
            name, validated_df.filter("reason IS NOT NULL").drop(*NATURAL_KEYS)
        )
        valid_df = validated_df.filter("reason IS NULL").drop("reason")
        clean_store.replace(
            name, partition_by_season(valid_df), SEASON_YEAR_PARTITION, rebalance=False
        )

    def process_table(name: str) -> None:
        if name in FACTS and not tables.knows(name):
            split_derived_fact(name)
        else:
            split_table(name)
        clean_tables[name] = clean_store.read(name)

    for layer in LAYERS[:-1]:
        map_parallel(clean_store.spark, layer, process_table)
    store_tables(clean_tables, clean_store, list(MARTS))
    try:
        check_warehouse(
            clean_tables,
            clean_store,
            [check for check in ALL_CHECKS if check.table in STAR],
        )
    except ChecksFailed as exc:
        if any(check.table_name not in MARTS for check in exc.failed):
            raise
        log.warning("%s", exc)
    export_marts(clean_store, export_store)


def quarantined_keys(quarantine_store: TableStore) -> DataFrame:
    """Count quarantined rows by table, primary key and reason."""
    quarantined_df = union_all(
        quarantine_store.read(name).selectExpr(
            f"'{name}' AS table_name", f"{PRIMARY_KEYS[name]} AS row_key", "reason"
        )
        for name in (*DIMENSIONS, *FACTS)
    )
    return quarantined_df.groupBy(*quarantined_df.columns).agg(
        expr("count(*) AS row_count")
    )

"""Merge newly landed results into the staged results table and log the changes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chicane.operators.ingest import ingest_results, latest_landings
from chicane.operators.reconciliation import result_changes
from chicane.operators.staging import dedupe_results
from chicane.sources.files import checkpoint_rows
from chicane.sources.store import TableStore

STAGED_RESULTS = "staged_results"
KEYLESS_RESULTS = "keyless_results"
CHANGE_LOG = "result_changes"

_PARTITION_COLUMNS = ["season_year"]
_PENDING_MERGE = "open_merge"
_KEY_NOT_NULL_SQL = "season IS NOT NULL AND round IS NOT NULL AND driver_id IS NOT NULL"


def _collect_seasons(df: DataFrame, column: str) -> list[int]:
    return [row[column] for row in df.select(column).distinct().collect()]


def stage_results(results: DataFrame, store: TableStore) -> None:
    """Initialise the staged table from deduplicated raw results."""
    store.replace(STAGED_RESULTS, dedupe_results(results), _PARTITION_COLUMNS)


def merge_amended_results(landings: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite each season in the latest landed pages with their results and return the changes.

    Only changed season partitions are rewritten. A merge writes to the change log before updating
    the table, and stays pending until both writes finish. A rerun after an interruption resumes the
    pending merge, so it produces the same table and logs each change exactly once.
    Results with a null season, round or driver are quarantined in ``keyless_results``.
    """
    landed = checkpoint_rows(ingest_results(latest_landings(landings)))
    store.replace(KEYLESS_RESULTS, landed.filter(f"NOT ({_KEY_NOT_NULL_SQL})"))
    valid_results = landed.filter(_KEY_NOT_NULL_SQL)
    new_results = dedupe_results(valid_results)
    season_col = col("season_year")
    stored = (
        store.read(STAGED_RESULTS)
        if store.exists(STAGED_RESULTS)
        else new_results.limit(0)
    )
    old_results = stored.filter(
        season_col.isin(_collect_seasons(valid_results, "season"))
    )

    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    merge_id = store.read_note(CHANGE_LOG, _PENDING_MERGE) or now
    store.write_note(CHANGE_LOG, _PENDING_MERGE, merge_id)
    log_entries = result_changes(old_results, new_results).withColumn(
        "merge_id", lit(merge_id)
    )
    store.replace_partitions(CHANGE_LOG, log_entries, ["merge_id", *_PARTITION_COLUMNS])
    changes = (
        store.read(CHANGE_LOG).filter(col("merge_id") == merge_id).drop("merge_id")
    )

    amended = new_results.filter(
        season_col.isin(_collect_seasons(changes, "season_year"))
    )
    store.replace_partitions(STAGED_RESULTS, amended, _PARTITION_COLUMNS)
    store.write_note(CHANGE_LOG, _PENDING_MERGE, None)
    return changes

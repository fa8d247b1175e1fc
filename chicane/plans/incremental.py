"""Partition the fact tables by season and rewrite only the stale partitions.

Each fact table records, per season, the raw load id and calendar hash it was built from. A run
detects changes from this metadata alone, regardless of which job made them or when.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chicane.operators.facts import NATURAL_KEYS, partition_by_season
from chicane.operators.frames import union_all
from chicane.operators.staging import apply_and_rebuild_keys
from chicane.plans.models import FACTS, STAGING, Warehouse
from chicane.plans.raw_layer import get_season_load_ids
from chicane.sources.files import written
from chicane.sources.store import TableStore

SEASON_YEAR_PARTITION = ["season_year"]

_LAST_BUILD = "last_build"


def _filter_seasons(
    df: DataFrame, seasons: Collection[str], column: str = "season_year"
) -> DataFrame:
    return df.filter(f"{column} IN ({', '.join(seasons) or 'NULL'})")


def _hash_calendars(races: DataFrame) -> dict[str, int]:
    """Return a hash of each season's races, circuits and dates."""
    hash_expr = expr("bit_xor(xxhash64(race_key, circuit_key, race_date))")
    return {
        str(year): digest
        for year, digest in races.groupBy(*SEASON_YEAR_PARTITION)
        .agg(hash_expr)
        .collect()
    }


def _get_input_versions(warehouse: Warehouse, name: str) -> dict[str, dict] | None:
    """Return a fact table's input versions by season, or None if raw load ids are unavailable."""
    _, staging_table, *joined_tables = FACTS[name]
    load_ids = (
        get_season_load_ids(warehouse.raw, STAGING[staging_table][1])
        if warehouse.raw
        else None
    )
    if load_ids is None:
        return None
    versions = {season: {"load": load_id} for season, load_id in load_ids.items()}
    if "dim_race" in joined_tables:
        calendar_hashes = _hash_calendars(
            _filter_seasons(warehouse["dim_race"], load_ids)
        )
        for season, version in versions.items():
            version.update(
                calendar=calendar_hashes.get(season), lapped=warehouse.lapped
            )
    return versions


def _hash_rows(df: DataFrame, sign: int) -> DataFrame:
    """Return each row's season, SHA-256 digest and ``sign``. 0.0 and -0.0 hash the same."""
    normalisers = {"string": "binary({0}) AS {0}", "double": "{0} + 0D AS {0}"}
    fields = ", ".join(
        normalisers.get(dtype, "{0}").format(column) for column, dtype in df.dtypes
    )
    digest_sql = f"unhex(sha2(to_json(struct({fields})), 256)) AS digest"
    return df.selectExpr(*SEASON_YEAR_PARTITION, digest_sql, f"{sign} AS change")


def _count_row_changes(old_df: DataFrame, new_df: DataFrame) -> dict[str, list[int]]:
    """Count rows added and removed per season, comparing whole rows and including duplicates."""
    season_counts = (
        union_all([_hash_rows(old_df, -1), _hash_rows(new_df, 1)])
        .groupBy(*SEASON_YEAR_PARTITION, "digest")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
        .groupBy(*SEASON_YEAR_PARTITION)
        .agg(expr("array(sum(greatest(change, 0)), sum(greatest(-change, 0)))"))
    )
    return {str(season): counts for season, counts in season_counts.collect()}


def _build_fact_for_seasons(
    warehouse: Warehouse, name: str, seasons: Collection[str]
) -> DataFrame:
    """Build a fact table, with its natural keys, from only these seasons' raw rows and races.

    The result is cheap to read twice. The inputs are filtered because a filter on the output would
    not be pushed down to the deduplication or the race calendar.
    """
    _, staging_table, *joined_tables = FACTS[name]
    raw_table = STAGING[staging_table][1]
    inputs = Warehouse({}, warehouse.lapped)
    inputs[raw_table] = _filter_seasons(warehouse[raw_table], seasons, "season")
    for table in joined_tables:
        inputs[table] = _filter_seasons(warehouse[table], seasons)
    fact_df = inputs.derive(name, ids=True)
    return apply_and_rebuild_keys(fact_df, written) if joined_tables else fact_df


def _update_seasons(
    warehouse: Warehouse,
    store: TableStore,
    name: str,
    old_versions: dict[str, dict],
    new_versions: dict[str, dict],
) -> dict[str, list[int]]:
    """Rewrite the seasons that were reloaded or whose rows changed with their other inputs."""
    stale_seasons = [
        season
        for season in new_versions
        if old_versions.get(season) != new_versions[season]
    ]
    if not stale_seasons:
        return {}
    changes = {
        s: [0, 0]
        for s in stale_seasons
        if old_versions.get(s, {}).get("load") != new_versions[s]["load"]
    }
    fact_df = _build_fact_for_seasons(warehouse, name, stale_seasons)
    changes |= _count_row_changes(
        _filter_seasons(store.read(name), stale_seasons), fact_df.drop(*NATURAL_KEYS)
    )
    changed_df = partition_by_season(_filter_seasons(fact_df, changes))
    store.replace_partitions(name, changed_df, SEASON_YEAR_PARTITION, rebalance=False)
    return changes


def update_fact_table(
    warehouse: Warehouse, store: TableStore, name: str, incremental: bool
) -> None:
    """Update a fact table incrementally or by full rebuild. Both produce the same rows."""
    new_versions = _get_input_versions(warehouse, name)
    old_versions = (
        (store.read_note(name, _LAST_BUILD) or {}).get("inputs")
        if incremental
        else None
    )
    if (
        new_versions is None
        or old_versions is None
        or not set(old_versions) <= set(new_versions)
    ):
        fact_df = warehouse.derive(name, ids=True)
        store.replace(
            name, partition_by_season(fact_df), SEASON_YEAR_PARTITION, rebalance=False
        )
        changes = None
    else:
        changes = _update_seasons(warehouse, store, name, old_versions, new_versions)
    store.write_note(name, _LAST_BUILD, {"inputs": new_versions, "changes": changes})


def summarise_fact_changes(store: TableStore) -> DataFrame:
    """Report the row count and the last build's changes for each fact table and season.

    A full rebuild marks every season as rewritten. It is not compared with the previous table, so
    ``rows_added`` and ``rows_removed`` are null.
    """

    def build_when_clause(name: str) -> str:
        changes = (store.read_note(name, _LAST_BUILD) or {}).get("changes")
        map_entries = ", ".join(
            f"{s}, array({a}, {r})" for s, (a, r) in (changes or {}).items()
        )
        map_sql = "NULL" if changes is None else f"map({map_entries})"
        return f"WHEN '{name}' THEN CAST({map_sql} AS MAP<BIGINT, ARRAY<BIGINT>>)"

    fact_rows = union_all(
        store.read(name).selectExpr(f"'{name}' AS table_name", *SEASON_YEAR_PARTITION)
        for name in FACTS
    )
    row_counts = fact_rows.groupBy(*fact_rows.columns).agg(
        expr("count(*) AS row_count")
    )
    return (
        row_counts.withColumn(
            "changes",
            expr(f"CASE table_name {' '.join(map(build_when_clause, FACTS))} END"),
        )
        .withColumn("own", expr("try_element_at(changes, season_year)"))
        .selectExpr(
            *row_counts.columns,
            "IF(changes IS NULL, NULL, coalesce(own[0], 0)) AS rows_added",
            "IF(changes IS NULL, NULL, coalesce(own[1], 0)) AS rows_removed",
            "changes IS NULL OR own IS NOT NULL AS rewritten",
        )
    )

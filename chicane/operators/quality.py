"""Run data quality checks: each ``check_*`` returns violations, and the report counts them.

Checks of the same kind share scans and shuffles. Passing a materialized result of
:func:`aggregate_checks` as ``tally`` shares them across kinds as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when, xxhash64

from chicane.operators import checks as declared
from chicane.operators.checks import (
    PRIMARY_KEYS,
    Between,
    ChampionRule,
    Check,
    NotNull,
    OneOf,
    Relationship,
    Unique,
)
from chicane.operators.frames import union_all
from chicane.operators.sieve import build_bitmap, find_duplicate_hashes, probe_bitmap
from chicane.sources.tables import empty_table

Tables = Mapping[str, DataFrame]
AnyCheck = TypeVar("AnyCheck", bound=Check)

CHECK_KEY = ["check_kind", "table_name", "subject"]

_KEY_VALUE_COLUMNS = ["table_name", "column_name", "key_value"]
_DUPLICATES_SCHEMA = (
    "table_name STRING, column_name STRING, key_value STRING, occurrences BIGINT"
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _select_matching_rows(
    tables: Tables,
    checks: Sequence[AnyCheck],
    condition_sql: Callable[[AnyCheck], str],
    fields_sql: Callable[[AnyCheck], str],
) -> DataFrame:
    """For each check, select ``fields_sql`` from its table's rows that match ``condition_sql``."""
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)

    def evaluate_checks(table: str, table_checks: list[AnyCheck]) -> DataFrame:
        structs = ", ".join(
            f"struct({condition_sql(c)} AS picked, {_quote_sql_string(c.subject)} AS column_name, {fields_sql(c)})"
            for c in table_checks
        )
        candidates_df = tables[table].filter(
            " OR ".join(f"({condition_sql(c)})" for c in table_checks)
        )
        return candidates_df.selectExpr(
            f"{_quote_sql_string(table)} AS table_name", f"inline(array({structs}))"
        )

    evaluated_df = union_all(
        evaluate_checks(table, table_checks)
        for table, table_checks in checks_by_table.items()
    )
    return evaluated_df.filter("picked").drop("picked")


def _failure_condition_sql(check: Check) -> str:
    """Return a SQL predicate for failing rows, or candidate rows if the check spans other rows."""
    if isinstance(check, Between | OneOf):
        return outside(check)
    return f"{check.column} IS {'NULL' if isinstance(check, NotNull) else 'NOT NULL'}"


def _failure_key_sql(check: Check) -> str:
    """Return SQL for the key and value columns used to report a failing or candidate row."""
    if isinstance(check, Between | OneOf):
        return _bad_value_sql(check, "key_value")
    key = check.found_in if isinstance(check, NotNull) else check.column
    return f"string({key}) AS key_value, double(NULL) AS bad_number, string(NULL) AS bad_text"


def aggregate_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Compute counts for the checks in one scan per table. Champion rules are not supported.

    Each missing value, invalid value and foreign key gets a row with its ``row_count``. Unique
    keys are counted by ``_hash`` only, and get a row only if the hash is duplicated.
    """

    def metadata_sql(check: Check) -> str:
        return (
            f"struct('{check.kind}' AS check_kind, {_quote_sql_string(check.table)} AS table_name,"
            f" {_quote_sql_string(check.subject)} AS column_name, {_quote_sql_string(check.severity)} AS severity)"
        )

    def fields_sql(check: Check) -> str:
        check_index = metadata_structs.index(metadata_sql(check))
        is_hashed = isinstance(check, Unique)
        return (
            f"{check_index} AS number, {is_hashed} AS hashed, {_failure_key_sql(check)}"
        )

    # Encode each check as an index for the shuffle, then restore its metadata afterwards.
    metadata_structs = [metadata_sql(check) for check in checks]
    grouped = _select_matching_rows(
        tables, checks, _failure_condition_sql, fields_sql
    ).groupBy(
        "number",
        when(col("hashed"), xxhash64(*_KEY_VALUE_COLUMNS)).alias("_hash"),
        expr("IF(hashed, NULL, key_value) AS key_value"),
        "bad_number",
        "bad_text",
    )
    return (
        grouped.agg(expr("count(*) AS row_count"))
        .filter("_hash IS NULL OR row_count > 1")
        .withColumn("name", expr(f"array({', '.join(metadata_structs)})[number]"))
        .select("name.*", "_hash", "key_value", "bad_number", "bad_text", "row_count")
    )


def _get_check_counts(
    tables: Tables, checks: Sequence[Check], tally: DataFrame | None
) -> DataFrame:
    """Filter ``tally`` to the kind these checks share, or compute their counts if it is None."""
    if tally is None:
        return aggregate_checks(tables, checks)
    return tally.filter(col("check_kind") == checks[0].kind)


def _find_duplicate_values(
    tables: Tables, checks: Sequence[Unique], tally: DataFrame | None = None
) -> DataFrame:
    """Find duplicate values, counting hashes first so only candidates are shuffled and compared.

    If ``tally`` is given, tables with no duplicate hashes are not rescanned.
    """
    if tally is not None:
        tally = _get_check_counts(tables, checks, tally)
        candidate_columns = (
            tally.select("table_name", "column_name").distinct().collect()
        )
        checks = [
            check
            for check in checks
            if (check.table, check.subject) in candidate_columns
        ]
        if not checks:
            return empty_table(tally.sparkSession, _DUPLICATES_SCHEMA)
    values_df = _select_matching_rows(
        tables,
        checks,
        _failure_condition_sql,
        lambda c: f"string({c.column}) AS key_value",
    )
    hashes_df = (
        find_duplicate_hashes(values_df, _KEY_VALUE_COLUMNS) if tally is None else tally
    )
    probed_df = probe_bitmap(
        values_df, _KEY_VALUE_COLUMNS, build_bitmap(hashes_df), "may_recur"
    )
    grouped = probed_df.filter("may_recur").groupBy(*_KEY_VALUE_COLUMNS)
    return grouped.agg(expr("count(*) AS occurrences")).filter("occurrences > 1")


def check_unique(
    tables: Tables, checks: Sequence[Unique] = declared.UNIQUE_CHECKS
) -> DataFrame:
    """Return duplicate keys with their occurrence counts."""
    return _find_duplicate_values(tables, checks).drop("column_name")


def check_not_null(
    tables: Tables,
    checks: Sequence[NotNull] = declared.NOT_NULL_CHECKS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return the locations and counts of nulls in required columns."""
    null_counts_df = _get_check_counts(tables, checks, tally)
    return null_counts_df.selectExpr(
        "table_name", "column_name", "key_value AS found_in", "row_count"
    )


def check_relationships(
    tables: Tables,
    checks: Sequence[Relationship] = declared.RELATIONSHIP_CHECKS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return foreign keys missing from their dimension. Keys are aggregated before the join."""
    checks_by_subject = {check.subject: check for check in checks}
    parent_keys_df = union_all(
        tables[c.parent].selectExpr(
            f"{_quote_sql_string(subject)} AS column_name", f"{c.column} AS missing_key"
        )
        for subject, c in checks_by_subject.items()
    )
    return (
        _get_check_counts(tables, checks, tally)
        .withColumnRenamed("key_value", "missing_key")
        .join(parent_keys_df, ["missing_key", "column_name"], "left_anti")
        .select("table_name", "column_name", "missing_key", "row_count")
    )


def outside(check: Between | OneOf) -> str:
    """Return a SQL predicate matching values that fail the check."""
    if isinstance(check, Between):
        return f"{check.column} NOT BETWEEN {check.low} AND {check.high}"
    return (
        f"{check.column} NOT IN ({', '.join(map(_quote_sql_string, check.accepted))})"
    )


def _bad_value_sql(check: Between | OneOf, key_alias: str) -> str:
    number_sql, text_sql = (
        (check.column, "NULL") if isinstance(check, Between) else ("NULL", check.column)
    )
    return (
        f"string({PRIMARY_KEYS.get(check.table, 'NULL')}) AS {key_alias},"
        f" double({number_sql}) AS bad_number, string({text_sql}) AS bad_text"
    )


def check_values(
    tables: Tables,
    checks: Sequence[Between | OneOf] = declared.VALUE_CHECKS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return each value that is out of range or not an accepted value, with its row's key.

    If ``tally`` is given, identical violations are returned as one row with a ``row_count``.
    """

    def fields_sql(check: Between | OneOf) -> str:
        return f"{_bad_value_sql(check, 'row_key')}, {_quote_sql_string(check.severity)} AS severity"

    if tally is None:
        return _select_matching_rows(tables, checks, outside, fields_sql)
    counts_df = _get_check_counts(tables, checks, tally).drop("check_kind", "_hash")
    return counts_df.withColumnRenamed("key_value", "row_key")


def _find_invalid_seasons(tables: Tables, checks: Sequence[ChampionRule]) -> DataFrame:
    season_stats = {
        table: tables[table]
        .groupBy("season_year")
        .agg(
            expr("count_if(is_champion) AS champion_rows"),
            expr("min(points) FILTER (WHERE is_champion) AS champion_points"),
            expr("max(points) AS max_points"),
        )
        for table in {check.table for check in checks}
    }
    return _select_matching_rows(
        season_stats,
        checks,
        lambda check: check.broken_if,
        lambda _: "season_year, champion_rows, champion_points, max_points",
    )


def check_champions(
    tables: Tables, checks: Sequence[ChampionRule] = declared.CHAMPION_CHECKS
) -> DataFrame:
    """Return seasons that do not have exactly one champion, or whose champion was outscored."""
    violations_df = _find_invalid_seasons(tables, checks)
    return violations_df.drop("table_name").withColumnRenamed(
        "column_name", "rule_name"
    )


# Maps each check kind to its violation finder. Champion rules apply to seasons, not rows.
_VIOLATION_FINDERS = {
    Unique.kind: _find_duplicate_values,
    NotNull.kind: check_not_null,
    Relationship.kind: check_relationships,
    Between.kind: check_values,
    ChampionRule.kind: lambda tables, checks, _: _find_invalid_seasons(tables, checks),
}


def _violations_to_failures(kind: str, violations_df: DataFrame) -> DataFrame:
    """Count each violation as ``row_count`` failures if that column exists, otherwise as one."""
    count_sql = "row_count" if "row_count" in violations_df.columns else "1L"
    return violations_df.selectExpr(
        f"'{kind}' AS check_kind",
        "table_name",
        "column_name AS subject",
        f"{count_sql} AS failures",
    )


def build_check_catalog(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its identifying columns and severity."""
    rows = (
        ", ".join(map(_quote_sql_string, (c.kind, c.table, c.subject, c.severity)))
        for c in checks
    )
    values_sql = ", ".join(f"({row})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS checks({', '.join(CHECK_KEY)}, severity)"
    )


def quality_report(
    tables: Tables,
    checks: Sequence[Check] = declared.DATA_CHECKS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return one row per check, with its failure count and outcome (pass, warn or fail).

    If given, ``tally`` must have been computed from the same checks. It is read once per check
    kind, so it should be materialized to files.
    """
    failure_dfs = [
        _violations_to_failures(kind, find_violations(tables, kind_checks, tally))
        for kind, find_violations in _VIOLATION_FINDERS.items()
        if (kind_checks := [check for check in checks if check.kind == kind])
    ]
    outcome_sql = (
        "CASE WHEN failures = 0 THEN 'pass' WHEN only_warns THEN 'warn' ELSE 'fail' END"
    )
    return (
        union_all(
            [*failure_dfs, build_check_catalog(failure_dfs[0].sparkSession, checks)]
        )
        .groupBy(*CHECK_KEY)
        .agg(
            expr("coalesce(sum(failures), 0) AS failures"),
            expr("bool_and(severity = 'warn') AS only_warns"),
        )
        .selectExpr(*CHECK_KEY, "failures", f"{outcome_sql} AS outcome")
    )

"""Assemble a query's DuckDB definition from the ``.sql`` files it depends on."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"(?:(?<=FROM )|(?<=JOIN ))\w+")


def build_sql_definition(
    name: str, instead: Mapping[str, str] | None = None, extra_dirs: Sequence[Path] = ()
) -> str:
    """Build a single statement for ``<name>.sql``, inlining each file it references as a CTE.

    ``instead`` maps input tables to replacement definitions. ``extra_dirs`` lists additional
    directories to search for ``.sql`` files.
    """
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def resolve_table(table: str, overrides: Mapping[str, str]) -> str:
        if table in overrides:
            return resolve_table(overrides[table], {})
        if table in sql_paths and table not in ctes:
            sql = sql_paths[table].read_text(encoding="utf-8")
            ctes[table] = _TABLE_NAME_PATTERN.sub(
                lambda match: resolve_table(match[0], overrides), sql
            )
        return table

    if name not in sql_paths:
        raise KeyError(f"There is no {name}.sql")
    resolve_table(name, instead or {})
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

NULL_MARKER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns, cast to strings and concatenated with ``-``.

    The hash is deterministic, so fact tables can derive their foreign keys without a join.
    """
    key_parts = ", ".join(
        f"coalesce(string({column}), '{NULL_MARKER}')" for column in columns
    )
    return expr(f"md5(concat_ws('-', {key_parts}))")

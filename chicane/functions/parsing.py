"""Parse numbers, dates and lap times from string columns.

Leading and trailing spaces are ignored, and malformed values become null. Spark's casts are too
permissive (``1e3``, ``nan``, ``2020-1-1``), so each value is validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_UNSIGNED_DECIMAL = "([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *{pattern} *\z'"


def parse_integer(column: str) -> Column:
    """Parse an optionally signed 64-bit integer: ``07`` is 7, ``12.0`` is null."""
    return expr(
        f"IF({_full_match_sql(column, '[+-]?[0-9]+')}, try_cast({column} AS BIGINT), NULL)"
    )


def parse_decimal(column: str) -> Column:
    """Parse an optionally signed decimal number as a double: ``3.0`` is 3, ``1,5`` is null."""
    value = f"try_cast({column} AS DOUBLE)"
    is_valid = _full_match_sql(column, f"[+-]?{_UNSIGNED_DECIMAL}")
    return expr(f"IF({is_valid} AND abs({value}) < double('inf'), {value}, NULL)")


def parse_date(column: str) -> Column:
    """Parse a ``YYYY-MM-DD`` date. Invalid calendar dates become null."""
    is_valid = _full_match_sql(column, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return expr(f"IF({is_valid}, try_cast({column} AS DATE), NULL)")


def parse_duration_seconds(column: str) -> Column:
    """Parse a duration such as ``1:29.179`` or ``59.812`` into seconds."""
    is_valid = _full_match_sql(column, f"([0-9]+:)?{_UNSIGNED_DECIMAL}")
    minutes = f"IF(contains({column}, ':'), try_cast(substring_index({column}, ':', 1) AS DOUBLE), 0)"
    seconds = f"try_cast(substring_index({column}, ':', -1) AS DOUBLE)"
    return expr(f"IF({is_valid}, 60 * {minutes} + {seconds}, NULL)")

"""Numeric helpers that keep calculations consistent across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx


def nan_to_null(column: str) -> Column:
    """Replace NaN with null.

    NaN marks missing values in the inputs, but Spark would include it in sums and sort it highest.
    """
    return expr(f"nanvl({column}, NULL)")


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return expr(
        " AND ".join(f"{c} > double('-inf') AND {c} < double('inf')" for c in columns)
    )


def decade_of(year: str) -> Column:
    """Round the year down to a multiple of ten."""
    return expr(f"{year} - pmod({year}, 10)")


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts, rounded half up.

    Uses integer arithmetic so that floating-point error cannot round an exact half down.
    """
    scale = 10**decimals
    return expr(
        f"(({numerator} * {2 * scale} + {denominator}) div (2 * {denominator})) / {scale}"
    )


def stable_sum(column: str) -> Column:
    """Sum the column, returning 0 if there are no values.

    The result is rounded so that floating-point error cannot reorder ties.
    """
    return expr(f"round(coalesce(sum({column}), 0), 9)")


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Return an array of quantiles from a small mergeable sketch, with at most 0.1% rank error."""
    return percentile_approx(expr(column), list(probabilities), accuracy=1000)


def rotate_point(x: str, y: str, degrees: str) -> tuple[Column, Column]:
    """Rotate the point anticlockwise about the origin. A null or NaN angle is treated as 0."""
    angle = f"radians(coalesce(nanvl({degrees}, NULL), 0))"
    return (
        expr(f"{x} * cos({angle}) - {y} * sin({angle})"),
        expr(f"{x} * sin({angle}) + {y} * cos({angle})"),
    )

"""Prefilter a large table to a few candidate rows without shuffling the rest.

The values of interest are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is
broadcast. There are no false negatives, but false positives increase as the bitmap fills up, so
candidate rows must be verified with an exact check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

# Maximum number of rows in a bitmap. Each row holds one 64-bit word.
WORDS = 1 << 18


def _word(hash_sql: str) -> str:
    return f"pmod(shiftright({hash_sql}, 6), {WORDS})"


def _bit_mask_sql(hash_sql: str) -> str:
    return f"shiftleft(1L, int({hash_sql} & 63))"


def hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*columns).alias("_hash"))


def find_duplicate_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the hashes of ``columns`` that occur more than once. Only hashes are shuffled."""
    return (
        hash_columns(df, columns)
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def build_bitmap(hashes_df: DataFrame) -> DataFrame:
    """Build a bitmap with the bit for each hash set."""
    grouped = hashes_df.groupBy(expr(f"{_word('_hash')} AS _word"))
    return grouped.agg(expr(f"bit_or({_bit_mask_sql('_hash')}) AS _bits"))


def probe_bitmap(
    df: DataFrame, columns: Sequence[str], bits: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, false only if the hash of ``columns`` is definitely not in ``bits``."""
    hash_sql = f"xxhash64({', '.join(columns)})"
    return (
        df.join(broadcast(bits), expr(f"_word = {_word(hash_sql)}"), "left")
        .withColumn(
            flag_col, expr(f"coalesce(_bits, 0) & {_bit_mask_sql(hash_sql)} <> 0")
        )
        .drop("_word", "_bits")
    )

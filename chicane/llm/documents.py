"""Key, deduplicate and filter whole document rows without depending on their other column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from chicane.llm.batches import text_or_empty
from chicane.operators.ranking import first_per_group


def document_key(*content_cols: str) -> Column:
    """Build the ``document`` key from ``doc_id`` and a hash of ``content_cols``.

    The hash distinguishes rows whose ids are null or duplicated.
    """
    digest = xxhash64(*map(text_or_empty, content_cols), *map(isnull, content_cols))
    # Cast to the exact type of a materialised copy so that joins on the key can reuse a shuffle.
    return (
        struct("doc_id", digest)
        .cast("struct<doc_id: long, digest: long>")
        .alias("document")
    )


def deduplicate_documents(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Return one ``row`` struct per ``document`` key.

    Among rows that share a key, keep the one whose other columns sort first as JSON.
    """
    keyed = docs.select(document_key(*content_cols), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields(*content_cols))
    return first_per_group(keyed, ["document"], [tiebreaker])


def prefilter_by_doc_id(
    docs: DataFrame, doc_ids: DataFrame, n_buckets: int = 500_000
) -> DataFrame:
    """Keep rows whose ``doc_id`` may be in ``doc_ids``, without shuffling any text.

    Ids are hashed into ``n_buckets`` buckets and only the non-empty buckets are broadcast, which
    bounds the broadcast size regardless of the number of ids. All matching rows are kept, but hash
    collisions cause false positives that a later join must remove.
    """
    bucket = expr(f"pmod(xxhash64(bigint(doc_id)), {n_buckets})")
    id_buckets = doc_ids.select(bucket.alias("cell")).distinct()
    return docs.join(broadcast(id_buckets), bucket == id_buckets["cell"], "left_semi")


def filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that meet ``condition`` after ``annotate`` adds columns from ``text``."""
    return (
        annotate(docs.select(struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )

"""Mix sources to target weights along a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled, laid end to end, anew for every epoch, and cut into blocks of
equal token count. The van der Corput sequence deals the slots of the mix to the sources, and a
source's nth slot takes its nth block. So every stretch of the mix has nearly the target weights,
and the whole meets them to the token. Tokens are words here.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from chicane.llm.batches import text_or_empty
from chicane.llm.documents import document_key, deduplicate_documents
from chicane.llm.words import WORD_PATTERN
from chicane.operators.ranking import running_sum
from chicane.operators.skew import lookup_join
from chicane.sources.files import MeasuredRows, materialize_with_metric, written

# A source's documents and slots are ranked in 2 ** 12 stripes, so no task holds a whole source.
_STRIPE_BITS = 12


class MixPlan(NamedTuple):
    """``sizes`` has a row per document and ``targets`` one per source. ``spans`` is the mix itself.

    A span says that the block in ``slot`` holds, from ``block_offset`` on, ``n_tokens`` tokens of
    ``document``, starting at its ``first_token``, in that source's ``epoch``.
    """

    sizes: DataFrame
    targets: MeasuredRows
    spans: DataFrame


def cyclic_weights(*weights: float) -> Column:
    """Weigh the sources in turn, in code point order with null last, starting over as needed."""
    return lit([float(weight) for weight in weights])[col("place") % len(weights)]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Weigh the sources by name."""
    named = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*named, lit(default))


def compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_epochs: float
) -> DataFrame:
    """Share ``volume`` times all tokens by weight, giving no source over ``max_epochs`` its size.

    Resharing the excess until none is left ends with one level of tokens per unit of weight for
    all sources below their cap. It is the highest level that results from capping the first few
    sources, in the order in which they fill up. The windows here see one row per source.
    """
    filling = "ORDER BY try_divide(cap, weight), place ROWS BETWEEN"
    capped = (
        f"coalesce(sum(cap) OVER ({filling} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    sharing = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, place DESC)"
    level = f"try_divide({volume}D * sum(source_size) OVER () - {capped}, {sharing})"
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", expr("row_number() OVER (ORDER BY source NULLS LAST) - 1"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", expr(f"if(weight > 0, {max_epochs}D * source_size, 0)"))
        .withColumn("level", expr(level))
        .withColumn("target", expr("least(cap, weight * max(level) OVER ())"))
        .withColumn("quota", expr("least(bigint(round(target)), floor(cap))"))
        .drop("cap", "level")
    )


def _with_start_offset(
    rows: DataFrame, stripe: str, order: list[str], length: str
) -> DataFrame:
    """Lay each source's rows end to end and add their ``start``. Stripes follow the order."""
    rows = rows.withColumn("stripe", expr(stripe))
    stripes = rows.groupBy("place", "stripe").agg(expr(f"sum({length}) AS total"))
    ahead = running_sum(["place"], ["stripe"], "total") - col("total")
    within = running_sum(["place", "stripe"], order, length) - expr(length)
    return (
        rows.join(
            stripes.select("place", "stripe", ahead.alias("ahead")), ["place", "stripe"]
        )
        .withColumn("start", col("ahead") + within)
        .drop("stripe", "ahead")
    )


def schedule_blocks(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Which ``block`` of which source, by its ``place``, each ``slot`` takes.

    The first 2 ** k van der Corput points hit each of 2 ** k equal cells once. The sources own
    consecutive cells, one per block of their quota, so each gets exactly its slots. Points beyond
    the last source stay idle, which leaves gaps in the slot numbers.
    """
    owners = (
        targets.filter("quota > 0")
        .selectExpr("place", f"(quota - 1) div {block_tokens} + 1 AS blocks")
        .selectExpr("place", "blocks", "sum(blocks) OVER (ORDER BY place) AS high")
    )
    n_sources, n_blocks = owners.selectExpr(
        "count(*)", "coalesce(max(high), 1)"
    ).first()
    bits = max(1, (n_blocks - 1).bit_length())
    mirrored = " | ".join(
        f"((id >> {bit} & 1) << {bits - 1 - bit})" for bit in range(bits)
    )
    # Points meet the cumulative weights by an equi-join on equal bands of the unit interval.
    band = n_blocks // max(n_sources, 2**_STRIPE_BITS) + 1
    bands = owners.selectExpr("place", "high", "high - blocks AS low").withColumn(
        "band", expr(f"explode(sequence(low div {band}, (high - 1) div {band}))")
    )
    points = (
        targets.sparkSession.range(2**bits)
        .selectExpr("id AS slot", f"{mirrored} AS point")
        .withColumn("band", expr(f"point div {band}"))
    )
    at_most = n_sources + n_blocks // band
    slots = lookup_join(points, MeasuredRows(bands, at_most), ["band"], ["slot"])
    slots = slots.filter("point >= low AND point < high")
    stripe = f"slot >> {max(0, bits - _STRIPE_BITS)}"
    ranked = _with_start_offset(slots.select("place", "slot"), stripe, ["slot"], "1")
    return ranked.selectExpr("slot", "place", "start AS block")


def _with_targets(sizes: DataFrame, targets: MeasuredRows) -> DataFrame:
    key = "struct(source) AS source_key"
    lookup = targets.select(key, "place", "source_size", "target", "quota")
    return lookup_join(sizes.selectExpr("*", key), lookup, ["source_key"], ["document"])


def _blocks(
    sizes: DataFrame, targets: MeasuredRows, block_tokens: int, seed: int
) -> DataFrame:
    """The pieces of documents that make up each source's blocks, up to its quota."""
    passes = (
        _with_targets(sizes, targets)
        .filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0L, (quota - 1) div source_size))"))
        .select("document", "size", "place", "quota", "epoch")
        .withColumn("draw", xxhash64("document", "epoch", lit(seed)))
    )
    stripe = f"(epoch << {_STRIPE_BITS}) + (draw >> {64 - _STRIPE_BITS})"
    touched = f"sequence(start div {block_tokens}, (stop - 1) div {block_tokens})"
    return (
        _with_start_offset(passes, stripe, ["draw", "document"], "size")
        .filter("start < quota")
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn("block", explode(expr(touched)))
        .withColumn("cut", expr(f"greatest(start, block * {block_tokens})"))
        .selectExpr(
            "place",
            "block",
            f"cut % {block_tokens} AS block_offset",
            "document",
            "epoch",
            "cut - start AS first_token",
            f"least(stop, (block + 1) * {block_tokens}) - cut AS n_tokens",
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the tokens in ``docs`` (``doc_id``, ``source``, ``text``).

    ``weight`` may use a source's ``source``, ``source_size`` and ``place`` in name order; a null
    or negative weight is 0. No document is taken more than ``max_epochs`` times, rounded up.

    A null source is a source of its own. Null and empty texts have size 0 and are never taken; a
    long text spans many blocks. Rows equal in id, source and text are one document, and other
    rows are separate ones, even with a null or shared id. All orders follow seeded hashes, so
    there are no ties and reruns agree. Other columns are ignored. No rows give an empty mix.
    """
    size = (
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    source = col("source").cast("string").alias("source")
    sizes = written(
        docs.select(document_key("source", "text"), source, size).distinct()
    )
    targets = materialize_with_metric(
        compute_source_targets(sizes, weight, volume, max_epochs)
    )
    slots = schedule_blocks(targets.rows, block_tokens)
    blocks = _blocks(sizes, targets, block_tokens, seed)
    return MixPlan(sizes, targets, slots.join(blocks, ["place", "block"]))


def count_sampled_tokens(mix: MixPlan) -> DataFrame:
    """For every document, how many of its tokens the mix has ``taken``, repeats counted."""
    taken = mix.spans.groupBy("document").agg(
        F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
    )
    return (
        _with_targets(mix.sizes, mix.targets)
        .join(taken, "document", "left")
        .fillna({"taken": 0})
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )
    )


def materialize_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """The rows of ``docs``, whole and in the order of the mix, once for each epoch that takes them.

    The one document at which a source's quota ends is included if at least half of it is taken.
    """
    turns = (
        mix.spans.groupBy("document", "epoch")
        .agg(
            expr("sum(n_tokens) AS taken"),
            expr("min(struct(slot, block_offset)) AS turn"),
        )
        .join(mix.sizes, "document")
        .filter("2 * taken >= size")
        .select("document", "turn.*")
    )
    rows = deduplicate_documents(docs, "source", "text")
    return rows.join(turns, "document").orderBy("slot", "block_offset").select("row.*")

"""Group near-duplicate documents with an exact Jaccard similarity join and prefix filtering.

Under any global ordering of shingles, two similar sets share at least one shingle in their
prefixes (their first few shingles). Candidate pairs are generated using ascending document
frequency and must also pass the prefix filter under several hash orderings before their full sets
are compared.

Identical sets are deduplicated before the join, and sets that are already connected are not
compared, so the cost of a large near-duplicate group is linear in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)

from chicane.llm.components import connected_components
from chicane.llm.documents import document_key, deduplicate_documents
from chicane.llm.shingles import count_shared_shingles, with_shingles
from chicane.operators.ranking import first_per_group, top_n_per_group
from chicane.operators.skew import lookup_join, skew_join, with_group_aggregates
from chicane.sources.files import MeasuredRows, materialize_with_metric, written
from chicane.sources.tables import empty_table

# Factor by which the number of probes per posting list grows each iteration.
_PROBE_GROWTH = 30

# Approximate cost of a row that contains a full shingle set, relative to an ordinary row.
_SET_WEIGHT = 200


def _prefix_length_sql(percent: int) -> str:
    return f"int(size - (size * {percent} + 99) div 100 + 1)"


def _build_candidate_sets(
    docs: DataFrame,
    candidate_keys: DataFrame,
    width: int,
    percent: int,
    n_orderings: int,
) -> DataFrame:
    """Build each candidate document's shingle set, with a ``node`` id and hashed ``prefixes``."""
    texts = docs.select(document_key("text"), "text")
    texts = lookup_join(
        texts, materialize_with_metric(candidate_keys), ["document"], ["document"]
    )
    prefix_exprs = (
        f"slice(sort_array(transform(shingles, s -> xxhash64(s, {seed}))), 1, prefix_length)"
        for seed in range(1, n_orderings)
    )
    return written(
        with_shingles(first_per_group(texts, ["document"], ["document"]), width)
        .withColumn("prefix_length", expr(_prefix_length_sql(percent)))
        .withColumn("prefixes", expr(f"array({', '.join(prefix_exprs)})"))
        .withColumn("node", monotonically_increasing_id())
        .select("node", "document", "digest", "size", "shingles", "prefixes")
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of each ``node`` by the shared shingles in its rarest-first prefix.

    ``reach`` is the size of the largest set it can match if this is the first shingle they share.
    """
    node_shingles = sets.selectExpr("node", "explode(shingles) AS shingle")
    frequencies = with_group_aggregates(
        node_shingles, ["shingle"], ["node"], expr("count(*) AS holders")
    )
    max_match_size_sql = (
        f"(size - position) * {100 + percent} div {percent} - size AS reach"
    )
    return (
        frequencies.groupBy("node")
        .agg(expr("sort_array(collect_list(struct(holders, shingle))) AS ordered"))
        .withColumn("size", size("ordered").cast("long"))
        .selectExpr(
            "node",
            "size",
            f"posexplode(slice(ordered, 1, {_prefix_length_sql(percent)})) AS (position, entry)",
        )
        .filter("entry.holders > 1")
        .selectExpr("entry.shingle", "node", "size", max_match_size_sql)
    )


def _get_unresolved_entries(index: DataFrame, roots: MeasuredRows) -> DataFrame:
    """Return the entries of posting lists that still span multiple components, with their ``root``.

    An entry is flagged as ``outsider`` unless it belongs to the component with the most entries in
    its list and that component has more than one. Every unresolved pair therefore includes a
    flagged entry. Entries whose size bounds rule out any match in their list are dropped.
    """
    entries = lookup_join(index, roots, ["node"], ["shingle"], "left")
    entries = entries.withColumn("root", coalesce("root", "node"))
    size_bounds = F.min("least").alias("least"), F.max("widest").alias("widest")
    unresolved_lists = (
        entries.selectExpr("shingle", "root", "size AS least", "reach AS widest")
        .groupBy("shingle", "root")
        .agg(count("*").alias("n"), *size_bounds)
        .groupBy("shingle")
        .agg(
            count("*").alias("n_roots"),
            expr("max(struct(n, root)) AS main"),
            *size_bounds,
        )
        .filter("n_roots > 1 AND least <= widest")
        .selectExpr(
            "shingle", "least", "widest", "if(main.n > 1, main.root, NULL) AS main_root"
        )
    )
    return (
        lookup_join(
            entries, materialize_with_metric(unresolved_lists), ["shingle"], ["node"]
        )
        .filter("least <= reach AND size <= widest")
        .selectExpr(*entries.columns, "root IS DISTINCT FROM main_root AS outsider")
    )


def _generate_candidate_pairs(
    entries: DataFrame, probes: MeasuredRows, n_probes: int
) -> DataFrame:
    """Pair each probe with the size-compatible entries of other components in its posting list."""
    probes = probes.select("shingle", "struct(node, root, size, reach) AS probe")
    return (
        lookup_join(entries, probes, ["shingle"], ["node"], weight=n_probes)
        .filter("root != probe.root AND size <= probe.reach AND probe.size <= reach")
        .selectExpr("probe.node AS probe", "node")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that pass every hash ordering's prefix filter and the exact Jaccard check."""
    payload = struct("size", "prefixes", "shingles")
    probe_sets = sets.select(col("node").alias("probe"), payload.alias("a"))
    node_sets = sets.select("node", payload.alias("b"))
    probe_joined = skew_join(pairs, probe_sets, ["probe"], ["node"], weight=_SET_WEIGHT)
    joined = skew_join(
        probe_joined,
        node_sets,
        ["node"],
        ["probe"],
        weight=_SET_WEIGHT,
        counted_in=pairs,
    )
    prefix_filter = (
        "array_min(zip_with(a.prefixes, b.prefixes, (p, q) -> arrays_overlap(p, q)))"
    )
    intersection_size = "size(array_intersect(a.shingles, b.shingles))"
    jaccard_filter = (
        f"{100 + percent}L * {intersection_size} >= {percent} * (a.size + b.size)"
    )
    return joined.filter(f"{prefix_filter} AND {jaccard_filter}").select(
        "probe", "node"
    )


def _find_similar_components(sets: DataFrame, percent: int) -> MeasuredRows:
    """Return the connected components of the set similarity graph as ``node`` and ``root``.

    In each iteration, some ``outsider`` entries of every posting list probe the rest of the list
    and are then removed from it. Sets with the fewest rare shingles probe first, because a group's
    original document is the most similar to all its near-duplicates. Iteration stops only when no
    ``outsider`` entries remain, so no edge that would merge two components is missed.
    """
    index = written(_build_prefix_index(sets, percent))
    roots = MeasuredRows(empty_table(sets.sparkSession, "node: long, root: long"), 0)
    n_probes = 1
    while True:
        entries, n_pending = materialize_with_metric(
            _get_unresolved_entries(index, roots), "count_if(outsider)"
        )
        if not n_pending:
            return roots
        probe_order = [expr("size / (size + reach)"), "node"]
        probes = materialize_with_metric(
            top_n_per_group(
                entries.filter("outsider"), ["shingle"], probe_order, n_probes
            )
        )
        edges = _verified(
            written(_generate_candidate_pairs(entries, probes, n_probes)), sets, percent
        )
        roots = connected_components(roots.rows.union(edges))
        if probes.size == n_pending:
            return roots
        index = entries.drop("root", "outsider").join(
            probes.rows, ["shingle", "node"], "left_anti"
        )
        n_probes *= _PROBE_GROWTH


def _with_representatives(
    docs: DataFrame, width: int, percent: int, n_orderings: int
) -> DataFrame:
    """Return each row's ``document`` key, set ``size`` and group representative (``leader``)."""
    if not (0 < percent <= 100 and width > 0 and n_orderings > 1):
        raise ValueError(
            "The join needs 1 to 100 percent, a positive width and several orders."
        )
    signatures = with_shingles(
        docs.select(document_key("text"), "text"), width, members=False
    )
    signatures, n_shingles = materialize_with_metric(
        signatures.drop("text"), "sum(size)"
    )
    min_document = expr(
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS first"
    )
    distinct_sets = signatures.filter("size > 0").groupBy("digest", "tag", "size")
    distinct_sets = distinct_sets.agg(min_document, expr("count(*) AS n"))
    # Skip sets whose entire rarest-first prefix occurs in no other set, as they cannot match.
    candidate_keys = (
        distinct_sets.join(count_shared_shingles(docs, width, n_shingles), "tag")
        .filter(f"100 * shared >= {percent} * size")
        .select("first.document")
    )
    sets = _build_candidate_sets(docs, candidate_keys, width, percent, n_orderings)
    members = sets.select("node", "document", "digest")
    members = lookup_join(
        members, _find_similar_components(sets, percent), ["node"], ["node"], "left"
    )
    members = members.withColumn("root", coalesce("root", "node"))
    representatives = (
        with_group_aggregates(members, ["root"], ["node"], min_document)
        .select("digest", "first")
        .union(distinct_sets.filter("n > 1").select("digest", "first"))
        .groupBy("digest")
        .agg(expr("min(first).document AS leader"))
    )
    joined = lookup_join(
        signatures,
        materialize_with_metric(representatives),
        ["digest"],
        ["document"],
        "left",
    )
    return joined.selectExpr("document", "size", "coalesce(leader, document) AS leader")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, n_orderings: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Two documents are linked if their sets of ``width``-word shingles, taken over the full ``text``,
    have a Jaccard similarity of at least ``percent`` percent. Shingles are compared by 64-bit hash.
    ``n_orderings`` is the number of orderings used for prefix filtering and does not affect results.

    Null and empty texts have no shingles and never match. Duplicate rows are preserved. Rows with a
    null or duplicate id are grouped by text like any other row, and a group with only null ids has
    a null ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    return _with_representatives(docs, width, percent, n_orderings).selectExpr(
        "document.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, n_orderings: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the text. Rows without words form their own
    groups and are kept, but like all rows they are deduplicated on id and text.
    """
    representatives = _with_representatives(docs, width, percent, n_orderings).filter(
        "document = leader"
    )
    retained_keys = representatives.select("document").distinct()
    return (
        deduplicate_documents(docs, "text")
        .join(retained_keys, "document")
        .select("row.*")
    )

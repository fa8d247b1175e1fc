"""Turn trees of replies into conversations, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from chicane.llm.batches import text_or_empty
from chicane.llm.chat_template import render_conversations
from chicane.operators.ranking import (
    first_per_group,
    row_number_in_group,
    top_n_per_group,
)
from chicane.operators.skew import lookup_join
from chicane.sources.files import MeasuredRows, materialize_with_metric, written

_MESSAGE_KEY = ["tree", "message_id"]
_BRANCH_KEY = ["tree", "leaf_id"]


def _with_tree_key(rows: DataFrame, *columns: str) -> DataFrame:
    """A struct around the id lets the conversation without one join like any other."""
    return rows.selectExpr("struct(conv_id) AS tree", *columns)


def _build_ancestor_tables(links: MeasuredRows) -> tuple[list[MeasuredRows], DataFrame]:
    """Each message's ``ancestor`` 1, 2, 4, ... replies up; and the messages that reach no root.

    Each table is the self-join of the one before. Only a cycle can keep it from shrinking.
    """
    replies = links.rows.selectExpr(
        "tree", "message_id AS reply", "parent_id AS message_id"
    )
    above = links.select("tree", "message_id", "message_id AS ancestor")
    tables: list[MeasuredRows] = []
    while True:
        joined = lookup_join(replies, above, _MESSAGE_KEY, ["reply"])
        above = materialize_with_metric(
            joined.selectExpr("tree", "reply AS message_id", "ancestor")
        )
        if not above.size or tables and above.size == tables[-1].size:
            return tables, above.rows
        tables.append(above)
        replies = above.rows.selectExpr(
            "tree", "message_id AS reply", "ancestor AS message_id"
        )


def _expand_paths(links: MeasuredRows) -> DataFrame:
    """Every root-to-leaf path, as a row per message with its ``height`` above the leaf.

    The longest jumps come first, so the rows about double each round and are never more than
    the result has.
    """
    tables, rootless = _build_ancestor_tables(links)
    answered = links.rows.select("tree", "parent_id")
    no_leaves = rootless.select(*_MESSAGE_KEY).union(answered).distinct()
    leaves = links.rows.join(no_leaves, _MESSAGE_KEY, "left_anti")
    paths = written(
        leaves.selectExpr(*_MESSAGE_KEY, "message_id AS leaf_id", "0L AS height")
    )
    for level, ancestors in reversed(list(enumerate(tables))):
        jumped = f"struct(ancestor AS message_id, height + {2**level} AS height)"
        paths = written(
            lookup_join(paths, ancestors, _MESSAGE_KEY, ["leaf_id"], "left")
            .selectExpr(
                *_BRANCH_KEY, f"inline(array(struct(message_id, height), {jumped}))"
            )
            .filter("message_id IS NOT NULL")
        )
    return paths


def _format_best_branches(
    links: DataFrame, texts: DataFrame, branches: int
) -> DataFrame:
    """Choose the paths by ids and scores alone, so that only the texts wanted are gathered."""
    counted = materialize_with_metric(links)
    paths = _expand_paths(counted)
    scored = (
        lookup_join(
            paths, counted.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY, ["leaf_id"]
        )
        .groupBy(*_BRANCH_KEY)
        .agg(expr("round(avg(score), 9) AS score"), expr("count(*) AS length"))
    )
    order = [desc_nulls_last("score"), desc("length"), "leaf_id"]
    best = top_n_per_group(scored, ["tree"], order, branches, "branch").drop("length")
    chosen = materialize_with_metric(paths.join(best, _BRANCH_KEY))
    turns = lookup_join(
        texts, chosen.select("*", "-height AS turn"), _MESSAGE_KEY, ["message_id"]
    )
    rendered = render_conversations(turns, ["tree", "branch", "leaf_id", "score"])
    return rendered.select("tree.conv_id", *rendered.columns[1:])


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each conversation.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths rank by their mean score, then by length, then by the lesser leaf id. The result has
    ``conv_id``, ``branch`` (the rank), ``leaf_id``, ``score``, ``formatted`` and ``loss_spans``.

    A message whose parent is null or absent is a root. Messages without an id, and those in or
    below a cycle, are on no path. Null and NaN scores are left out of the mean; null roles and
    texts are empty; a null ``conv_id`` is a conversation. Of rows that share an id, the best
    scored counts. Texts of any length stay whole, a path of n messages takes about log2(n) rounds,
    other columns are ignored, and no rows give no rows.
    """
    columns = [
        "message_id",
        "parent_id",
        "role",
        "text",
        "nanvl(double(score), NULL) AS score",
    ]
    order = [desc_nulls_last("score"), "parent_id", "role", "text"]
    known = _with_tree_key(messages, *columns).filter("message_id IS NOT NULL")
    distinct = written(first_per_group(known, _MESSAGE_KEY, order))
    links = distinct.drop("role", "text")
    texts = distinct.drop("parent_id", "score")
    return _format_best_branches(links, texts, branches)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format logs of ``conv_id``, ``turn``, ``role`` and ``text``: trees with a single branch.

    Each row replies to the one before it. Rows are ordered by turn, with null last, and then by
    role and text, so repeated rows and shared turn numbers all stay. The result, and the other
    odd cases, are those of :func:`format_reply_trees`.
    """
    turns = _with_tree_key(turns, "turn", "role", "text")
    turns = turns.withColumns({name: text_or_empty(name) for name in ("role", "text")})
    links = (
        turns.groupBy("tree")
        .count()
        .selectExpr("tree", "explode(sequence(1L, count)) AS message_id")
        .selectExpr(
            "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
        )
    )
    place = row_number_in_group(
        ["tree"], [asc_nulls_last("turn"), "role", "text"]
    ).cast("long")
    return _format_best_branches(
        links, turns.withColumn("message_id", place).drop("turn"), 1
    )

r"""A chat template that round-trips losslessly, implemented with Spark built-in functions only.

A turn is ``### role: text</turn>`` followed by a newline. Within roles and texts, ``###`` and
``</turn>`` are escaped by inserting a backslash, and literal backslashes are doubled, so content
cannot be mistaken for a turn delimiter. Unescaping drops each escape backslash and keeps the
character after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    expr,
    instr,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
)

from chicane.llm.batches import text_or_empty
from chicane.operators.ranking import running_sum

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_CONTROL_IN_TEXT = r"\\|#(?=##)|<(?=/turn>)"
_CONTROL_IN_ROLE = _CONTROL_IN_TEXT + "|:(?= )"


def _escape(content: Column, pattern: str) -> Column:
    return regexp_replace(content, pattern, r"$0\\")


def _unescape(content: Column) -> Column:
    return regexp_replace(content, r"(?s)\\(.)", "$1")


def render_conversations(
    turns_df: DataFrame, keys: Sequence[str], trained_role: str = "assistant"
) -> DataFrame:
    """Render ``turn``, ``role`` and ``text`` rows as one conversation per ``keys`` group.

    Returns the keys, ``formatted`` and ``loss_spans``. Each span holds the zero-based ``start``
    and the ``length`` of a ``trained_role`` message, in UTF-8 bytes of the formatted conversation.
    """
    escaped_role = _escape(text_or_empty("role"), _CONTROL_IN_ROLE)
    rendered_turns_df = (
        turns_df.select(
            *keys,
            "turn",
            (col("role") == trained_role).alias("trained"),
            concat(lit(TURN_START), escaped_role, lit(ROLE_END)).alias("head"),
            _escape(text_or_empty("text"), _CONTROL_IN_TEXT).alias("body"),
        )
        .withColumn("length", octet_length("body"))
        .withColumn("piece", concat("head", "body", lit(TURN_END)))
        .withColumn("stop", running_sum(keys, ["turn"], "octet_length(piece)"))
        .withColumn("start", (col("stop") - len(TURN_END) - col("length")).cast("int"))
    )
    return rendered_turns_df.groupBy(*keys).agg(
        expr(
            "array_join(sort_array(collect_list(struct(turn, piece))).piece, '') AS formatted"
        ),
        expr(
            "sort_array(collect_list(if(trained, struct(start, length), NULL))) AS loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        separator_pos = instr(turn, ROLE_END)
        role = substring(turn, len(TURN_START) + 1, separator_pos - len(TURN_START) - 1)
        text = substr(turn, separator_pos + len(ROLE_END))
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the original, unescaped text of each span."""

    def extract_spans(utf8_bytes: Column) -> Column:
        return transform(
            spans,
            lambda span: _unescape(
                substring(utf8_bytes, span.start + 1, span.length).cast("string")
            ),
        )

    # The single-element array makes Spark cast the text to binary once rather than once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]

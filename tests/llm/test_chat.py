"""Tests for reply tree branch selection and chat template round trips, using synthetic turns."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from chicane.llm import queries
from chicane.llm.chat_template import (
    extract_span_texts,
    parse_turns,
    render_conversations,
)
from chicane.llm.reply_trees import format_conversations, format_reply_trees
from tests.builders import collect_sorted
from tests.llm.samples import uses_python_udf, table

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "message_id": pa.int64(),
        "parent_id": pa.int64(),
        "score": pa.float64(),
        "text": pa.string(),
        "role": pa.string(),
    }
)
EDGE_CASE_FRAGMENTS = [
    "#",
    "###",
    "\\",
    "</turn>",
    "<",
    "/turn>",
    "\n",
    ": ",
    ":",
    " ",
    "é😀",
    "$0",
    "a",
]


def test_template_round_trips_arbitrary_roles_and_texts(spark):
    rng, rows = Random(2), []
    for n in range(400):
        role, text = (
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))
            for _ in range(2)
        )
        rows.append((n // 4, n % 4, "assistant" if n % 2 else role, text))
    parsed_df = render_conversations(
        table(spark, rows[::-1], TURN_SCHEMA), ["conv_id"]
    ).select(
        "conv_id",
        "formatted",
        parse_turns(col("formatted")),
        extract_span_texts(col("formatted"), col("loss_spans")),
    )
    for conv_id, formatted, turns, loss_texts in parsed_df.collect():
        conv_rows = rows[4 * conv_id : 4 * conv_id + 4]
        assert list(map(tuple, turns)) == [row[2:] for row in conv_rows]
        assert loss_texts == [conv_rows[1][3], conv_rows[3][3]]
        assert formatted.count("###") == formatted.count("</turn>") == 4


def test_edge_case_logs_preserve_all_turns_in_order(spark):
    logs = {
        1: [
            (0, "user", "a"),
            (0, "user", "a"),
            (5, "assistant", None),
            (None, "assistant", "z"),
        ],
        2: [(n, ("user", "assistant")[n % 2], f"é{n}") for n in range(-3, 16)],
        None: [(1, None, "b"), (1, "assistant", "#" * 500_000)],
    }
    expected = []
    for conv_id, turns in logs.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    rows = [
        (conv_id, *turn) for conv_id, turns in logs.items() for turn in reversed(turns)
    ]
    result_df = queries.chat_digests(table(spark, rows, TURN_SCHEMA)).drop(
        "formatted_chars"
    )
    assert collect_sorted(result_df) == expected
    assert not uses_python_udf(result_df)
    assert format_conversations(table(spark, [], TURN_SCHEMA)).count() == 0


def test_top_branches_match_leaf_to_root_traversal(spark):
    rng, rows, expected = Random(6), [], []
    for conv_id in range(12):
        parents = {
            n: rng.randrange(max(0, n - 4), n) if n else None
            for n in range(1 + conv_id)
        }
        scores, paths = {n: float(rng.randrange(3)) for n in parents}, []
        rows += [(conv_id, n, parents[n], scores[n], str(n), "user") for n in parents]
        for path in ([leaf] for leaf in set(parents) - set(parents.values())):
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            paths.append(
                (-sum(map(scores.get, path)) / len(path), -len(path), path[-1], path)
            )
        for branch, (*_, path) in enumerate(sorted(paths)[:2], start=1):
            expected.append((conv_id, branch, list(map(str, path))))
    cycles = [
        (20, 1, 2),
        (20, 2, 3),
        (20, 3, 1),
        (20, 4, 3),
        (20, 5, 5),
        (20, None, None),
    ]
    duplicates = [
        (None, 1, 99, float("nan"), "orphan"),
        (None, 2, 1, 1.0, "poor"),
        (None, 2, 1, 2.0),
    ]
    branches_df = format_reply_trees(
        table(spark, rows + cycles + duplicates * 2, MESSAGE_SCHEMA), branches=2
    )
    parsed_df = branches_df.select(
        "conv_id", "branch", parse_turns(col("formatted")).text
    )
    assert collect_sorted(parsed_df) == [*expected, (None, 1, ["orphan", ""])]

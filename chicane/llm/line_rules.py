"""Filter documents using repetition rules and their ratio of content to boilerplate.

A conditional random field (CRF) classifies each line as content or boilerplate. Training is weakly
supervised and needs no manual labels: seed rules label the unambiguous lines, and the CRF learns
from those labels and from neighbouring lines to classify the rest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from chicane.llm.batches import append_columns, to_list_array, text_or_empty
from chicane.llm.crf import CHAIN_LENGTH, UNKNOWN, LinearChainCrf, fit_crf
from chicane.llm.words import LineStats, compute_line_stats

CONTENT, BOILERPLATE = 0, 1

# Phrases typical of legal notices and site boilerplate.
NOTICE_PATTERN = (
    "©|copyright|all rights reserved|licensed under|released under|privacy policy|terms of use"
    "|terms of service|cookie|javascript|subscribe|sign in|log in|click here|read more"
)
_SENTENCE_TERMINATORS = list('.!?…。"”»)')

FEATURES = [
    "bias",
    "brevity",
    "symbols",
    "digits",
    "shouted",
    "stuttered",
    "repeated",
    "duplicate",
    "fragment",
    "notice",
]


def extract_line_features(lines: LineStats) -> np.ndarray:
    """Compute the :data:`FEATURES` of each line. All values are between 0 and 1."""
    counts = lines.counts
    n_words = lines.counts["words"]
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.content), -1)
    ends_sentence = np.asarray(
        pc.is_in(last_char, pa.array(_SENTENCE_TERMINATORS, last_char.type))
    )
    is_short = n_words < 25
    is_notice = np.zeros(len(n_words))
    is_notice[is_short] = pc.match_substring_regex(
        lines.content.filter(is_short), NOTICE_PATTERN, ignore_case=True
    )
    columns = {
        "bias": np.ones(len(n_words)),
        "brevity": 1 / n_words,
        "symbols": np.minimum(counts["symbols"] / n_words, 1),
        "digits": counts["digits"] / counts["chars"],
        **{
            name: counts[name] / n_words
            for name in ("shouted", "stuttered", "repeated")
        },
        "duplicate": counts["duplicate"],
        "fragment": ~ends_sentence & (n_words <= 3) & (counts["chars"] <= 30),
        "notice": is_notice,
    }
    return np.column_stack([columns[name] for name in FEATURES])


def assign_seed_labels(features: np.ndarray) -> np.ndarray:
    """Label lines that are clearly boilerplate or content, and mark the rest as ``UNKNOWN``."""
    columns = dict(zip(FEATURES, features.T))
    noise = np.max(
        [
            2 * columns["symbols"],
            columns["digits"],
            columns["shouted"],
            columns["stuttered"],
        ],
        axis=0,
    )
    is_flagged = columns["duplicate"] + columns["fragment"] + columns["notice"] > 0
    has_min_words = columns["brevity"] <= 1 / 4
    conditions = [
        is_flagged | has_min_words & (noise >= 0.6),
        has_min_words & (noise <= 0.2),
    ]
    return np.select(conditions, [BOILERPLATE, CONTENT], UNKNOWN)


def fit_line_model(
    docs: DataFrame, sample_documents: int = 3_000, max_lines: int = 30_000
) -> LinearChainCrf:
    """Fit the CRF on at most ``max_lines`` lines sampled from about ``sample_documents`` texts.

    Lines are sampled in consecutive runs. Documents and runs are both chosen by hashing ``doc_id``
    and ``text``, so sampling is deterministic. With no training lines, the model classifies every
    line as content.
    """

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        lines = compute_line_stats(texts)
        vectors = to_list_array(
            extract_line_features(lines).ravel(), [len(FEATURES)] * len(lines.text)
        )
        return [to_list_array(vectors, lines.per_text())]

    sample_modulus = max(1, docs.count() // sample_documents)
    sampled_docs = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    sampled_docs = sampled_docs.filter(f"pmod(draw, {sample_modulus}) = 0").distinct()
    schema = "lines array<array<double>>"
    sample = (
        append_columns(
            sampled_docs, text_or_empty("text"), schema, partial(map, featurize_batch)
        )
        .selectExpr("draw", "posexplode(lines) AS (line, features)")
        .orderBy(expr(f"xxhash64(draw, line div {CHAIN_LENGTH})"), "line")
        .limit(max_lines)
        .toArrow()
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    # Most texts have the same label throughout. Treat lines as independent in a quarter of the
    # texts so that the CRF does not rely more on a line's neighbours than on its own features.
    is_chained = (sample["draw"].to_numpy() >> 32) % 4 > 0
    linked = is_chained & (sample["line"].to_numpy() % CHAIN_LENGTH > 0)
    return fit_crf(features, linked, assign_seed_labels(features))


def apply_line_rules(
    docs: DataFrame,
    model: LinearChainCrf,
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Compute metrics over each full ``text``, classify its lines and add a ``kept`` flag.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words
    in repeated 5-grams); ``boilerplate``, one flag per line that contains a word;
    ``content_share``, the fraction of word characters in content lines; and ``base_failed``, true
    if there are too few words or too many repeated words. ``kept`` is true if ``base_failed`` is
    false and ``content_share`` is at least ``min_content_share``.

    Null and empty texts have zero counts and are not kept. Ties are classified as content. All rows
    are returned, including duplicates, and existing columns with these names are replaced. Empty
    input produces empty output.
    """

    def classify_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        lines = compute_line_stats(texts)
        labels = model.decode(
            extract_line_features(lines), np.diff(lines.text, prepend=-1) == 0
        )
        totals = {
            name: lines.per_text(lines.counts[name])
            for name in ("words", "chars", "symbols", "duplicate", "repeated")
        }
        content_chars = lines.per_text(lines.counts["chars"] * (labels == CONTENT))
        boilerplate_flags = to_list_array(
            pa.array(labels == BOILERPLATE), lines.per_text()
        )
        return [
            *totals.values(),
            boilerplate_flags,
            content_chars / np.maximum(totals["chars"], 1),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " boilerplate array<boolean>, content_share double"
    )
    base_failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return (
        append_columns(
            docs, text_or_empty("text"), schema, partial(map, classify_batch)
        )
        .withColumn("base_failed", expr(base_failed_sql))
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )

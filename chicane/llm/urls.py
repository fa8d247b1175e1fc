"""Filter URLs by rules, falling back to two character-level language models if no rule matches.

One variable-order Markov model is fitted on accepted URLs and one on rejected URLs. A URL's score
is its log-likelihood ratio per character, calibrated into a probability of rejection.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from chicane.llm.batches import (
    append_columns,
    batch_by_bytes,
    lengths_to_offsets,
    text_or_empty,
)
from chicane.llm.words import raw_bytes

# Sentinel bytes for the start and end of a URL. Neither occurs in valid UTF-8.
_START, _END = 0xFE, 0xFF

# Calibration clips scores to this magnitude and bins them by 0.01 to bound the rows it collects.
_MAX_SCORE = 20.0


class Rule(NamedTuple):
    """``allow`` or ``block`` a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and ASCII-lowercase it."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. On a tie, ``block`` takes precedence.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    url = text_or_empty("url")
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            lit([host + path, verdict]),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url_parts = {
        "host": url_host(url),
        "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    }
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _normalized_url() -> Column:
    return lower(regexp_replace(text_or_empty("url"), "^[A-Za-z]+://", ""))


def _extract_byte_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte n-grams packed into integers, and the number of n-grams per URL."""
    prefix = bytes([_START]) * (order - 1)
    suffix = bytes([_END])
    padded = pc.binary_join_element_wise(prefix, urls.cast(pa.binary()), suffix, b"")
    data, offsets = raw_bytes(padded)
    positions = np.flatnonzero(data != _START)
    ngrams = sum(
        data[positions - lag].astype(np.int64) << 8 * lag for lag in range(order)
    )
    return ngrams, np.diff(offsets) - len(prefix)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if it is missing."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )


class MarkovModel(NamedTuple):
    """Variable-order Markov model with Witten-Bell interpolation.

    A key is a 1 bit followed by the context bytes and the next byte. ``direct`` is the discounted
    probability of that byte given the context. The remaining probability mass backs off to the
    next shorter context, and finally to a uniform distribution over bytes.
    """

    order: int
    keys: np.ndarray
    direct: np.ndarray

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        contexts, context_indices = np.unique(self.keys >> 8, return_inverse=True)
        direct_mass = np.bincount(context_indices, self.direct)
        probability = np.full(len(ngrams), 1 / 256)
        for length in range(1, self.order + 1):
            keys = ngrams % 256**length + 256**length
            backoff_weight = 1 - _lookup_sorted(contexts, direct_mass, keys >> 8)
            probability = (
                _lookup_sorted(self.keys, self.direct, keys)
                + backoff_weight * probability
            )
        return np.log(probability)


class UrlModel(NamedTuple):
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0


def fit_markov_models(
    examples: DataFrame, order: int, min_share: float
) -> list[MarkovModel]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rejected in (False, True):
                class_urls = batch["address"].filter(
                    pc.equal(batch["rejected"], rejected)
                )
                for urls in batch_by_bytes([class_urls]):
                    ngrams, counts = np.unique(
                        _extract_byte_ngrams(urls, order)[0], return_counts=True
                    )
                    labels = np.full(len(counts), rejected)
                    yield pa.record_batch(
                        {"rejected": labels, "gram": ngrams, "n": counts}
                    )

    examples = examples.select(_normalized_url().alias("address"), "rejected")
    totals = examples.groupBy("rejected").agg(
        expr("sum(octet_length(address) + 1) AS total")
    )
    suffixes = ", ".join(f"gram % {256**n}L + {256**n}L" for n in range(1, order + 1))
    frequent_ngrams = (
        examples.mapInArrow(count_ngrams, "rejected boolean, gram long, n long")
        .selectExpr("rejected", "n", f"explode(array({suffixes})) AS key")
        .groupBy("rejected", "key")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "direct", expr("n / sum(n + 1) OVER (PARTITION BY rejected, key div 256)")
        )
        .join(broadcast(totals), "rejected")
        .filter(col("n") >= min_share * col("total"))
        .select("rejected", "key", "direct")
        .toArrow()
        .sort_by("key")
    )
    class_tables = (
        frequent_ngrams.filter(pc.equal(frequent_ngrams["rejected"], rejected))
        for rejected in (False, True)
    )
    return [
        MarkovModel(order, table["key"].to_numpy(), table["direct"].to_numpy())
        for table in class_tables
    ]


def _fit_platt_scaling(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve's slope and intercept to a score histogram using damped Newton steps."""
    n_rejected = counts[rejected].sum()
    n_accepted = counts[~rejected].sum()
    target = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (target - predicted)))
        coefficients += step / max(1.0, np.abs(features @ step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_url_model(
    examples: DataFrame, order: int = 5, min_share: float = 1e-5, n_folds: int = 5
) -> UrlModel:
    """Fit a model on rows with a ``url`` and a boolean ``rejected`` label, ignoring null labels.

    Rows are split into ``n_folds`` by URL hash. One fold is held out to calibrate the models fitted
    on the rest. An n-gram of up to ``order`` bytes is pruned unless its count is at least
    ``min_share`` of its class's total bytes. This makes the order variable and limits each model to
    ``order / min_share`` entries. If the training folds lack either class, the model always
    predicts 0.5. If only the calibration fold lacks a class, the raw score is used as the log-odds.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order is between 1 and 7.")
    examples = examples.select("url", "rejected").filter("rejected IS NOT NULL")
    is_held_out = pmod(xxhash64(_normalized_url()), lit(n_folds)) == 0
    model = UrlModel(
        *fit_markov_models(examples.filter(~is_held_out), order, min_share)
    )
    if not (len(model.accepted.keys) and len(model.rejected.keys)):
        return model._replace(slope=0.0)
    score_bin = (
        f"round(greatest(-{_MAX_SCORE}D, least({_MAX_SCORE}D, score)), 2) AS step"
    )
    scored = score_urls(examples.filter(is_held_out), model)
    histogram = sorted(scored.groupBy(expr(score_bin), "rejected").count().collect())
    if len({row.rejected for row in histogram}) < 2:
        return model
    slope, intercept = _fit_platt_scaling(*map(np.array, zip(*histogram)))
    return model._replace(slope=float(slope), intercept=float(intercept))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``score``, in nats per byte in favour of rejection, and ``block_probability``."""

    def score_batches(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for urls in batches:
            ngrams, lengths = _extract_byte_ngrams(urls, model.accepted.order)
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            log_ratio = model.rejected.log_probability(
                ngrams
            ) - model.accepted.log_probability(ngrams)
            scores = (
                np.add.reduceat(log_ratio[inverse], lengths_to_offsets(lengths)[:-1])
                / lengths
            )
            yield scores, _sigmoid(model.slope * scores + model.intercept)

    return append_columns(
        pages,
        _normalized_url(),
        "score double, block_probability double",
        score_batches,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Assign each ``url`` a ``verdict`` by rule, falling back to models trained on the rule verdicts.

    The models block a URL only if its ``block_probability`` is strictly above ``threshold``. All
    rows are preserved, including duplicates, and the columns added by :func:`apply_rules` and
    :func:`score_urls` overwrite any with the same names. A URL that is null or has no ``://`` gets
    an empty host and path, and is classified by the models. Long URLs are not truncated. Empty
    input returns an empty DataFrame.
    """
    labelled = apply_rules(pages, rules)
    model = fit_url_model(labelled.selectExpr("url", "verdict = 'block' AS rejected"))
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return score_urls(labelled, model).withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )

"""Score document quality with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Spark aggregates the class
moments over all labelled rows, and the fitted model is applied as a native column expression.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from chicane.llm.batches import append_columns, to_list_array, text_or_empty
from chicane.llm.words import compute_line_stats

# Features that are a fraction of a text's words or characters, as (numerator, denominator).
_RATIO_FEATURES = [
    ("symbols", "chars"),
    ("digits", "chars"),
    ("stops", "chars"),
    ("exclamations", "chars"),
    ("short", "words"),
    ("shouted", "words"),
    ("stuttered", "words"),
    ("repeated", "words"),
]
FEATURE_NAMES = [
    "brevity",
    "word_length",
    "variety",
    *(name for name, _ in _RATIO_FEATURES),
]

# Prevents a feature that is constant in the training data from dominating the score.
_MIN_VARIANCE = 1e-3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the :data:`FEATURE_NAMES` features of each text.

    Ratios use the arcsine square root transform. No feature grows with text length, so a text
    that is longer than every training example is not an outlier.
    """
    lines = compute_line_stats(texts)
    totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
    log_words = np.log1p(totals["words"])
    ratios = (
        totals[numerator] / (totals[denominator] + 1)
        for numerator, denominator in _RATIO_FEATURES
    )
    return np.column_stack(
        [
            1 / np.sqrt(1 + totals["words"]),
            np.log1p(totals["chars"]) - log_words,
            (1 + np.log1p(totals["fresh"])) / (1 + log_words),
            *(np.arcsin(np.sqrt(ratio)) for ratio in ratios),
        ]
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column computed from the full ``text``. Null text is treated as empty."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                compute_text_statistics(texts).ravel(),
                [len(FEATURE_NAMES)] * len(texts),
            )
        ]

    schema = "statistics array<double>"
    return append_columns(
        docs, text_or_empty("text"), schema, partial(map, compute_batch)
    )


class Gaussian(NamedTuple):
    """The mean of a class and the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, column: str) -> str:
        """Return SQL for an array column's log-density, omitting the constant all classes share."""
        centred = [f"({column}[{i}] - {mean:.17e})" for i, mean in enumerate(self.mean)]
        whitened = (
            " + ".join(f"{row[j]:.17e} * {centred[j]}" for j in range(i + 1))
            for i, row in enumerate(self.inverse_factor)
        )
        mahalanobis = " + ".join(f"pow({term}, 2)" for term in whitened)
        return (
            f"({np.log(np.diag(self.inverse_factor)).sum():.17e} - ({mahalanobis}) / 2)"
        )


class DiscriminantModel(NamedTuple):
    """The prior log-odds of label 1, and the Gaussians for labels 0 and 1 if both had examples."""

    prior: float
    classes: tuple[Gaussian, ...] = ()


def _compute_class_moments(
    examples: DataFrame, size: int
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, mean and covariance for each label."""
    index_pairs = list(combinations_with_replacement(range(size), 2))
    sums_sql = ", ".join(f"sum(statistics[{i}])" for i in range(size))
    products_sql = ", ".join(
        f"sum(statistics[{i}] * statistics[{j}])" for i, j in index_pairs
    )
    labelled = examples.selectExpr("int(label) AS label", "statistics").filter(
        "label IN (0, 1)"
    )
    totals = labelled.groupBy("label").agg(
        count("*"),
        expr(f"array({sums_sql}) AS sums"),
        expr(f"array({products_sql}) AS products"),
    )
    moments = {}
    for label, n, sums, product_sums in totals.collect():
        mean = np.array(sums) / n
        second_moment = np.zeros((size, size))
        rows, columns = zip(*index_pairs)
        second_moment[rows, columns] = second_moment[columns, rows] = (
            np.array(product_sums) / n
        )
        moments[label] = n, mean, second_moment - np.outer(mean, mean)
    return moments


def fit_discriminant(
    examples: DataFrame,
    pooling: float = 0.8,
    shrinkage: float = 0.1,
    size: int = len(FEATURE_NAMES),
) -> DiscriminantModel:
    """Fit the model on all rows with a ``label`` of 0 or 1 and ``statistics`` of length ``size``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the pooled diagonal by ``shrinkage``. Rows with a null or any other label are ignored, and
    duplicate rows are each counted. If either label has no examples, the model contains only the
    smoothed prior, which gives a probability of 0.5 when there are no examples at all.
    """
    moments = _compute_class_moments(examples, size)
    n_negative, n_positive = (
        moments[label][0] if label in moments else 0 for label in (0, 1)
    )
    prior = math.log((n_positive + 1) / (n_negative + 1))
    if len(moments) < 2:
        return DiscriminantModel(prior)
    pooled = sum(n * covariance for n, _, covariance in moments.values()) / (
        n_negative + n_positive
    )
    classes = []
    for _, mean, class_covariance in (moments[0], moments[1]):
        blended = (1 - pooling) * class_covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(pooled) + _MIN_VARIANCE
        )
        classes.append(Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk))))
    return DiscriminantModel(prior, tuple(classes))


def with_score(df: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the row's ``statistics``."""
    log_odds = f"{model.prior:.17e}"
    if model.classes:
        negative_sql, positive_sql = (
            gaussian.log_density("statistics") for gaussian in model.classes
        )
        log_odds += f" + {positive_sql} - {negative_sql}"
    return df.withColumn("score", expr(f"1 / (1 + exp(-({log_odds})))"))


def score_documents(docs: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Add ``statistics`` and a ``score`` from 0 to 1, replacing any columns with those names.

    The score depends only on the full ``text``, so identical texts get the same score. Null and
    empty texts are scored as having no words. All rows are returned, including duplicates, and
    empty input produces empty output.
    """
    return with_score(with_statistics(docs), model)

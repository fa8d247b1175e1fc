"""Test the quality classifier and line rules against NumPy, brute force, SQL and held-out labels."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chicane.llm import crf, discriminant, line_rules, queries
from chicane.llm.documents import prefilter_by_doc_id
from tests.builders import collect_sorted
from tests.compare import assert_same_rows
from tests.llm.samples import run_reference_sql, junk, prose, read_rows, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "é 😀\u00a0x\x1cy #<>",
    "a b c d e a b c d e f g h i j k",
    "a b c d\na b c d\n \n \nx\r\nx\nx\r\n",
    "z z z z z z",
    "z z z",
    prose(1, 10),
    prose(2, 9),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a mix of prose and junk documents; IDs divisible by three are junk."""
    return table(
        spark, [(n, prose(n, 30 + n) if n % 3 else junk(n // 3)) for n in range(120)]
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_rows(medium_dir, "labels")
    flipped = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    runs = (
        queries.quality_scores(spark, data_dir) for data_dir in (medium_dir, tmp_path)
    )
    scored, scored_flipped = (sorted(run.collect()) for run in runs)
    assert [row.score for row in scored] == pytest.approx(
        [row.score for row in scored_flipped]
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    predicted = {row.doc_id: row.predicted for row in scored if row.held_out}
    correct = [
        predicted[r["doc_id"]] == r["quality"]
        for r in labels
        if r["doc_id"] in predicted
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.97


def test_featurizing_only_labelled_texts_fits_same_model(spark, small_dir):
    all_stats_df = discriminant.with_statistics(
        queries.read_table(spark, small_dir, "documents")
    )
    expected = queries.fit_quality_model(spark, small_dir, all_stats_df)
    model = queries.fit_quality_model(spark, small_dir)
    assert model.prior == expected.prior and model.classes
    for actual_class, expected_class in zip(
        model.classes, expected.classes, strict=True
    ):
        np.testing.assert_allclose(actual_class.mean, expected_class.mean)
        np.testing.assert_allclose(
            actual_class.inverse_factor, expected_class.inverse_factor, atol=1e-9
        )


@pytest.mark.parametrize(
    "cells, kept", [(500_000, [3, 3, 7]), (1, [0, 1, 2, 3, 3, 4, 5, 6, 7])]
)
def test_prefilter_collisions_add_false_positives_but_never_drop_or_duplicate_rows(
    spark, cells, kept
):
    docs_df = table(spark, [(n, "text") for n in [*range(8), 3]]).selectExpr(
        "*", "'x' AS cell"
    )
    ids_df = table(spark, [(3,), (7,), (7,), (99,), (None,)]).selectExpr(
        "int(doc_id) AS doc_id"
    )
    filtered_df = prefilter_by_doc_id(docs_df, ids_df, cells)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in kept]


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(5)
    groups = [rng.normal(0, 1, (30, 3)) @ rng.normal(size=(3, 3)) + n for n in (0, 1)]
    groups[1] = groups[1][:20]
    rows = [(label, x.tolist()) for label, group in enumerate(groups) for x in group]
    schema = pa.schema({"label": pa.int32(), "statistics": pa.list_(pa.float64())})
    train_df = table(spark, [*rows, (None, [9.0] * 3), (7, [0.0] * 3)], schema)
    model = discriminant.fit_discriminant(train_df, pooling=0.25, shrinkage=0.2, size=3)

    class_covs = [np.cov(group.T, bias=True) for group in groups]
    pooled_cov = 0.6 * class_covs[0] + 0.4 * class_covs[1]
    for row in discriminant.with_score(train_df, model).collect():
        weights = []
        for group, class_cov in zip(groups, class_covs):
            regularized_cov = 0.8 * (0.75 * class_cov + 0.25 * pooled_cov)
            regularized_cov += np.diag(0.2 * np.diag(pooled_cov) + 1e-3)
            centered = row.statistics - group.mean(0)
            density = np.exp(-centered @ np.linalg.solve(regularized_cov, centered) / 2)
            weights.append(
                (len(group) + 1) * density / np.sqrt(np.linalg.det(regularized_cov))
            )
        assert row.score == pytest.approx(weights[1] / sum(weights))


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, mixed):
    train_df = discriminant.with_statistics(
        mixed.selectExpr("text", "doc_id % 3 > 0 AS label")
    )
    model = discriminant.fit_discriminant(train_df)
    junk_suffix_text = prose(7, 500) + " " + prose(8, 400_000).replace(" ", "### ")
    docs_df = table(
        spark,
        [
            *((None, text) for text in EDGE_CASE_TEXTS),
            (1, prose(900)),
            (2, junk_suffix_text),
        ],
    )
    scores = collect_sorted(
        discriminant.score_documents(docs_df, model), "doc_id", "score", "length(text)"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert scores[0][1] > 0.9 > 0.1 > scores[1][1]
    assert len({score for _, score, length in scores if not length}) == 1

    for subset_df, prior in (
        (train_df.limit(0), 0.5),
        (train_df.filter("label"), 81 / 82),
    ):
        scored_df = discriminant.score_documents(
            mixed.limit(1), discriminant.fit_discriminant(subset_df)
        )
        assert scored_df.first().score == pytest.approx(prior)
    assert discriminant.score_documents(table(spark, []), model).count() == 0


def make_chain_case(seed, length=7):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    return (
        model,
        rng.normal(size=(length, 3)),
        np.append(False, rng.random(length - 1) < 0.8),
    )


def path_score(model, features, linked, path):
    transition_scores = (
        model.transitions[a, b]
        for a, b, link in zip(path, path[1:], linked[1:])
        if link
    )
    return features @ model.weights @ np.array(path) + sum(transition_scores)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    case = make_chain_case(seed)
    best_path = max(product((0, 1), repeat=7), key=lambda path: path_score(*case, path))
    assert tuple(case[0].decode(*case[1:])) == best_path


def test_log_likelihood_gradient_matches_finite_differences():
    model, features, linked = make_chain_case(3)
    labels = np.array([1, crf.UNKNOWN, 0, 0, crf.UNKNOWN, 1, crf.UNKNOWN])

    def log_likelihood(params):
        perturbed = crf.LinearChainCrf(params[:3], params[3:].reshape(2, 2))
        paths = np.array(list(product((0, 1), repeat=7)))
        weights = np.exp(
            [path_score(perturbed, features, linked, path) for path in paths]
        )
        return np.log(
            weights[((paths == labels) | (labels < 0)).all(1)].sum() / weights.sum()
        )

    params = np.append(model.weights, model.transitions)
    expected = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6
        for h in 1e-6 * np.eye(7)
    ]
    gradient = crf.log_likelihood_gradient(model, features, linked, labels)
    assert gradient == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def line_model(mixed):
    return line_rules.fit_line_model(mixed)


def test_counts_match_reference_sql_and_clean_documents_are_kept(spark, small_dir):
    result = queries.quality_rules(spark, small_dir).toArrow()
    expected = run_reference_sql(
        "word_counts", documents=pq.read_table(f"{small_dir}/documents.parquet")
    )
    assert_same_rows(result.select(expected.column_names), expected)
    quality = {row["doc_id"]: row["quality"] for row in read_rows(small_dir, "labels")}
    for row in result.to_pylist():
        if row["base_failed"] or row["doc_id"] in quality:
            assert row["kept"] == (
                not row["base_failed"] and quality[row["doc_id"]] == 1
            )


def test_edge_case_counts_match_reference_sql(spark, line_model):
    docs_df = table(spark, list(enumerate(EDGE_CASE_TEXTS * 2)))
    expected = run_reference_sql(
        "word_counts", documents=docs_df.select("doc_id", "text").toArrow()
    )
    result_df = line_rules.apply_line_rules(docs_df, line_model)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_content_ratio_determines_whether_document_is_kept(spark, line_model):
    menu = "\n".join(prose(n, 8).replace(" ", " | ") for n in range(3))
    texts = [f"{prose(5, 108)}\n\n{menu}", f"{prose(5, 9)}\n{menu}", prose(6, 400_000)]
    docs_df = table(spark, [*enumerate(texts), (None, None), (None, None)])
    rows = collect_sorted(
        line_rules.apply_line_rules(docs_df, line_model),
        "doc_id",
        "kept",
        "boilerplate",
    )
    assert rows[:2] == [
        (0, True, [False] * 4 + [True] * 3),
        (1, False, [False] + [True] * 3),
    ]
    assert rows[2][:2] == (2, True) and rows[3:] == [(None, False, [])] * 2


def test_model_fit_on_empty_input_treats_all_lines_as_content(spark):
    empty_df = table(spark, [])
    model = line_rules.fit_line_model(empty_df)
    assert line_rules.apply_line_rules(empty_df, model).count() == 0
    assert line_rules.apply_line_rules(table(spark, [(1, junk(0))]), model).first().kept

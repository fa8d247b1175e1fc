"""Test URL rules against reference SQL and Markov models against n-gram counts, on synthetic URLs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chicane.llm import queries, urls
from tests.builders import collect_sorted
from tests.compare import assert_same_rows
from tests.llm.samples import run_reference_sql, prose, table

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
EXAMPLE_SCHEMA = pa.schema({"url": pa.string(), "rejected": pa.bool_()})


def make_labelled_urls(start, stop):
    accepted = [
        (f"https://{prose(n, 1)}org/news/{prose(-n, 1)}htm", False)
        for n in range(start, stop)
    ]
    rejected = [
        (f"http://win{n * 37}-cash.biz/x{n * 911}?ref={n}", True)
        for n in range(start, stop)
    ]
    return accepted + rejected


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(
        table(
            spark, [*make_labelled_urls(0, 150), ("http://a.b/", None)], EXAMPLE_SCHEMA
        )
    )


def test_rules_match_reference_sql(spark, small_dir):
    verdicts = queries.url_verdicts(spark, small_dir).toArrow()
    expected = run_reference_sql(
        "url_rules", pages=pq.read_table(f"{small_dir}/pages.parquet")
    )
    assert_same_rows(verdicts.select(range(4)), expected.select(range(4)))
    assert_same_rows(verdicts.select(range(5)).drop_null(), expected.drop_null())
    for row in verdicts.filter(verdicts["rule"].is_null()).to_pylist():
        assert row["verdict"] == (
            "block" if row["block_probability"] > 0.5 else "allow"
        )


def test_longest_rule_takes_precedence_and_edge_case_urls_are_classified(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?b",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://a.example.com/en/#x", "a.example.com", "/en/", "example.com/en/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("x://É.net/es/a://b.com/", "É.net", "/es/a://b.com/", "net/es/"),
        ("http://a.com?to=/en/", "a.com", "", None),
        ("http://a.org/" + "y" * 300_000, "a.org", "/" + "y" * 300_000, None),
        ("a.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = table(spark, [(None, url) for url, *_ in cases], PAGE_SCHEMA)
    classified = urls.classify_urls(pages, queries.URL_RULES).collect()
    assert Counter((r.url, r.host, r.path, r.rule) for r in classified) == Counter(
        cases
    )
    assert {row.verdict for row in classified} == {"allow", "block"}
    assert all(0 <= row.block_probability <= 1 for row in classified)


def test_defaults_to_allow_without_examples_of_both_classes(spark):
    blocked = [(n, f"http://a{n}.net/es/") for n in range(9)]
    pages = table(spark, [*blocked, (9, "x://a.org/")], PAGE_SCHEMA)
    unmatched_df = urls.classify_urls(pages, queries.URL_RULES).filter("rule IS NULL")
    assert collect_sorted(unmatched_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ]
    assert urls.classify_urls(table(spark, [], PAGE_SCHEMA), []).count() == 0


def test_model_generalises_to_unseen_urls(spark, model):
    scored = urls.score_urls(
        table(spark, make_labelled_urls(500, 600), EXAMPLE_SCHEMA), model
    ).collect()
    assert (
        np.mean([abs(row.block_probability - row.rejected) < 0.3 for row in scored])
        > 0.98
    )


@pytest.mark.parametrize("context", [b"news", b"\xfe\xfe\xfe\xfe", b"qqqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp(model.accepted.log_probability(ngrams)).sum() == pytest.approx(1)


def test_smoothing_matches_witten_bell_and_pruning_bounds_model_size(spark):
    rows = [
        (url.partition("://")[2], rejected)
        for url, rejected in make_labelled_urls(0, 20)
    ]
    counts = defaultdict(Counter)
    for padded in (
        b"\xfe\xfe" + url.encode() + b"\xff" for url, rejected in rows if rejected
    ):
        for pos in range(2, len(padded)):
            for context_len in range(3):
                counts[padded[pos - context_len : pos]][padded[pos]] += 1
    unpruned, pruned = (
        urls.fit_markov_models(table(spark, rows, EXAMPLE_SCHEMA), 3, threshold)[1]
        for threshold in (0, 0.03)
    )
    for ngram in (b"cas", b"in7", b"zzz", b"\xfe\xfew"):
        expected = 1 / 256
        for next_counts in filter(
            None, (counts[ngram[2 - context_len : 2]] for context_len in range(3))
        ):
            num_distinct = len(next_counts)
            expected = (next_counts[ngram[2]] + num_distinct * expected) / (
                next_counts.total() + num_distinct
            )
        packed = np.array([int.from_bytes(ngram, "big")])
        assert unpruned.log_probability(packed)[0] == pytest.approx(math.log(expected))
    assert 0 < len(pruned.keys) <= 3 / 0.03 < len(unpruned.keys)

"""Vectorized text functions must give the same result for a text regardless of its batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from chicane.llm import (
    bpe,
    discriminant,
    line_rules,
    queries,
    shingles,
    token_counts,
    words,
)
from chicane.llm.crf import LinearChainCrf
from chicane.llm.vocabulary import tokenizer_path
from tests.llm.samples import junk, prose

TEXTS = [
    "",
    " \n",
    "a b c",
    "d e a b c",
    "d e",
    prose(1),
    "",
    junk(3),
    prose(1),
    "é",
    "\n",
]


def line_labels():
    model = LinearChainCrf(np.linspace(-1, 3, len(line_rules.FEATURES)), np.eye(2))

    def predict_labels(texts):
        lines = words.compute_line_stats(texts)
        labels = model.decode(
            line_rules.extract_line_features(lines),
            np.diff(lines.text, prepend=-1) == 0,
        )
        return [labels[lines.text == i].tolist() for i in range(len(texts))]

    return predict_labels


def token_ids():
    codec = bpe.BpeCodec(tokenizer_path(queries.TOKENIZER).read_bytes())
    return lambda texts: codec.decode(codec.encode(texts)).to_pylist()


def counts():
    definition = tokenizer_path(queries.TOKENIZER).read_bytes()
    counter = token_counts.TokenCounter(definition, ".json", 1000, 100)
    return lambda texts: counter.count(texts).tolist()


def statistics():
    return lambda texts: discriminant.compute_text_statistics(texts).tolist()


def shingle_sets():
    return lambda texts: [
        shingle_set.tolist() for shingle_set in shingles.compute_shingle_sets(texts, 5)
    ]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
@pytest.mark.parametrize(
    "make", [line_labels, token_ids, counts, statistics, shingle_sets]
)
def test_single_text_results_match_batch_results(make, kind):
    compute, texts = make(), pa.array(TEXTS, kind)
    assert [compute(texts[i : i + 1])[0] for i in range(len(TEXTS))] == compute(texts)


@pytest.mark.parametrize("text", ["", "only one"])
def test_buckets_and_counts_batch_without_shared_shingles(text):
    bucketed = pa.table(shingles._bucket_shingles(pa.array([text]), 5, 3))
    assert bucketed.num_rows == bool(text)
    assert not text or shingles._count_shared(bucketed, 3).num_rows == 0

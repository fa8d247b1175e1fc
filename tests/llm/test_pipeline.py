"""Test each stage of the corpus pipeline with injected junk, short and duplicate documents."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from chicane.sources.files import written
from tests.builders import collect_sorted
from tests.llm.samples import junk, read_rows, table, split_words


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(small_dir, "labels") if row["quality"] == 1
    }
    texts = [
        row["text"]
        for row in read_rows(small_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    lines = {
        line[:15]: line
        for text in texts
        for line in text.split("\n")
        if len(line) > 500
    }
    clean_rows = [
        (n, line, "ab"[n % 2]) for n, line in enumerate(list(lines.values())[:20])
    ]
    junk_rows = [(100 + n, junk(n), "a") for n in range(4)]
    short_rows = [(110, "Of the and to.", "a"), (111, None, None), (None, "", "a")]
    duplicate_rows = [
        clean_rows[0],
        (120, clean_rows[1][1], None),
        (121, f"{clean_rows[2][1]} The end.", "b"),
    ]
    docs_df = table(spark, clean_rows + junk_rows + short_rows + duplicate_rows)
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = written(stage(spark, docs_df, small_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")
        )

    assert not any(id_counts["quality_classifier"][doc_id] for doc_id, *_ in junk_rows)
    assert id_counts["quality_rules"] == Counter(
        doc_id for doc_id, *_ in clean_rows + duplicate_rows
    )
    assert id_counts["near_duplicates"] == Counter(range(20))
    sizes = [len(split_words(text)) for _, text, _ in clean_rows]
    sampled_tokens = sum(
        sizes[doc_id] * count for doc_id, count in id_counts["source_mix"].items()
    )
    assert (
        abs(sampled_tokens - 1.5 * sum(sizes)) <= max(sizes)
        and max(id_counts["source_mix"].values()) == 2
    )
    assert id_counts["bpe_encoding"] == id_counts["source_mix"]
    assert docs_df.filter("n_tokens = 0 OR n_tokens <> size(token_ids)").isEmpty()


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

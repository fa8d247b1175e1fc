"""A five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of name, and empty input produces empty output. The two filters fit their models
on the data directory's unfiltered documents, which still contain negative examples.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chicane.llm import queries
from chicane.llm.discriminant import score_documents
from chicane.llm.documents import filter_by_text
from chicane.llm.jaccard import drop_near_duplicates
from chicane.llm.line_rules import apply_line_rules, fit_line_model
from chicane.llm.mixing import materialize_mix
from chicane.session import build_session
from chicane.sources.files import written


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is scored as an empty string."""
    score_fn = partial(score_documents, model=queries.fit_quality_model(spark, sf_dir))
    return filter_by_text(docs, score_fn, col("score") >= queries.QUALITY_THRESHOLD)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive or boilerplate."""
    model = fit_line_model(queries.read_table(spark, sf_dir, "documents"))
    return filter_by_text(docs, partial(apply_line_rules, model=model), col("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct document up to twice by source weight, excluding empty documents."""
    return materialize_mix(docs, queries.training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs. Null or empty text has no tokens."""
    return queries.encoded_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument("--out", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

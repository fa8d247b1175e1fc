"""Queries that run the text operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length

from chicane.llm import bpe, discriminant, extraction, jaccard, line_rules, mixing, urls
from chicane.llm.chat_template import extract_span_texts, parse_turns
from chicane.llm.documents import prefilter_by_doc_id
from chicane.llm.neighbours import nearest_neighbours
from chicane.llm.reply_trees import format_conversations
from chicane.llm.token_counts import count_tokens
from chicane.llm.vocabulary import tokenizer_path
from chicane.sources.files import written

URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]
QUALITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to the language models."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _compute_statistics(docs: DataFrame) -> DataFrame:
    return discriminant.with_statistics(docs.select("doc_id", "text")).drop("text")


def fit_quality_model(
    spark: SparkSession, data_dir: str, statistics: DataFrame | None = None
) -> discriminant.DiscriminantModel:
    """Fit the quality model on the labelled documents, excluding the 20% holdout set.

    Pass ``statistics`` to reuse precomputed statistics for all documents. Otherwise they are
    computed only for documents that may have a label.
    """
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    labels = labels.filter(~_is_holdout())
    if statistics is None:
        docs = read_table(spark, data_dir, "documents").filter(~_is_holdout())
        statistics = _compute_statistics(prefilter_by_doc_id(docs, labels))
    return discriminant.fit_discriminant(statistics.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    statistics = written(_compute_statistics(read_table(spark, data_dir, "documents")))
    scored = discriminant.with_score(
        statistics, fit_quality_model(spark, data_dir, statistics)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = line_rules.apply_line_rules(docs, line_rules.fit_line_model(docs))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the input words, with cyclic weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    return mixing.count_sampled_tokens(
        training_mix(read_table(spark, data_dir, "documents"))
    )


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded text."""
    texts = docs.select("doc_id", "text")
    return bpe.encode_texts(texts, tokenizer_path(TOKENIZER), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encoded_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_articles(read_table(spark, data_dir, "pages"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and the loss span text."""
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_span_texts(col("formatted"), col("loss_spans")), "").alias(
            "trained"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    turn_lines = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({turn_lines}, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, tokenizer_path(TOKENIZER)).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)

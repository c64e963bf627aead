"""Report queries that run each operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``benchmark`` (item_id, text). Every report has
one row per document. Long values are hashed so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, lower, lpad, sha2, size

from tradeyard.llm.corpus import read_corpus_table, is_held_out, sample_labelled_texts
from tradeyard.llm.decontamination import find_benchmark_passages
from tradeyard.llm.language_model import score_documents, train_language_model
from tradeyard.llm.pieces import encode_and_decode, load_model
from tradeyard.llm.quality_classifier import classify_quality, fit_document_classifier
from tradeyard.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tradeyard.llm.simhash import find_near_duplicate_groups
from tradeyard.llm.surrogates import pseudonymize_pii
from tradeyard.llm.toxicity import fit_lexicon, score_toxicity


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size(col("hit_words")).alias("n_hit"),
        _array_size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item, NULL AS doc_id, text FROM benchmark
    UNION ALL SELECT false, NULL, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, item, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT n, is_item, item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.n, b.item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows b ON d.passage = b.passage AND b.is_item AND NOT d.is_item
), totals AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (n) WHERE NOT is_item
"""


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply the quality classifier, with sources as hosts and languages as paths."""
    classifier = fit_document_classifier(sample_labelled_texts(docs, labels, "quality"))
    return classify_quality(docs, classifier, host=col("source"), path=col("lang"))


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality evidence, site priors, posterior score and ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_scores(docs, labels).select(
        "doc_id",
        "evidence",
        "host_prior",
        "path_prior",
        col("quality").alias("score"),
        "kept",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality rule metrics and flags, using documents labelled good as the trusted corpus."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_df = sample_labelled_texts(docs, labels, "quality").filter(
        col("label") == 1
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = apply_quality_rules(docs, fit_log_ratios(trusted_df, docs))
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return digests of both results."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_model(spark)
    ).select(
        "doc_id",
        _array_size(col("ids")).alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and types of PII entities replaced."""
    pseudonymized_df = pseudonymize_pii(read_corpus_table(spark, data_dir, "documents"))
    return pseudonymized_df.select(
        "doc_id",
        "text",
        _array_size(col("entity_kinds")).alias("n_replaced"),
        array_join("entity_kinds", ",").alias("entity_kinds"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on 90% of the documents and score all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", 10)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on 80% of the labels and score every document with it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out("doc_id", 5)
    lexicon = fit_lexicon(
        sample_labelled_texts(docs, labels.filter(~held_out), "toxic")
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("bigint")

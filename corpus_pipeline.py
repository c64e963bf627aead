"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymize and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns,
including any extra ones regardless of name. Every stage treats null text as empty, processes long
text without truncation, allows nulls in other columns, and returns no rows for empty input.
Duplicate rows are handled identically, except that near-duplicate removal keeps only one of them.

    spark-submit --py-files tradeyard.zip corpus_pipeline.py DATA_FOLDER TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from tradeyard.llm.columns import filter_with_operator
from tradeyard.llm.corpus import read_corpus_table
from tradeyard.llm.decontamination import find_benchmark_passages
from tradeyard.llm.pieces import encode_texts, load_model
from tradeyard.llm.queries import with_quality_scores
from tradeyard.llm.simhash import drop_near_duplicates
from tradeyard.llm.surrogates import pseudonymize_pii
from tradeyard.runtime.session import build_session
from tradeyard.runtime.workspace import materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier. Duplicate rows are all kept or all dropped."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return filter_with_operator(
        docs,
        ["doc_id", "text", "lang", "source"],
        lambda df: with_quality_scores(df, labels_df).filter("kept"),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return filter_with_operator(
        docs,
        ["text"],
        lambda df: find_benchmark_passages(df, benchmark_df).filter(
            size("hit_words") == 0
        ),
    )


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified documents."""
    pseudonymized_df = pseudonymize_pii(docs.select("text", struct("*").alias("row")))
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", text_length)
    )
    output_row = when(size("entity_kinds") > 0, updated_row).otherwise(col("row"))
    return pseudonymized_df.select(inline(array(output_row)))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the ``ids`` (token IDs ending with EOS) and ``n_tokens`` columns."""
    encoded_df = encode_texts(docs, load_model(spark))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", hide_personal_data),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.target
    )

"""Deduplication of rows that are identical except for their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tradeyard.functions.names import column
from tradeyard.operators.joins import skew_aware_join


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the minimum key and a count in ``copies``."""
    non_key_cols = [column(name) for name in df.columns if name != key]
    deduplicated_df = df.groupBy(*non_key_cols).agg(
        F.min(column(key)).alias(key), count("*").alias("copies")
    )
    return deduplicated_df.select(*map(column, df.columns), "copies")


def get_removed_duplicates(
    df: DataFrame, deduplicated_df: DataFrame, key: str
) -> DataFrame:
    """Map each key removed by ``deduplicate_rows`` to its surviving key, ``kept_<key>``.

    Materialize ``deduplicated_df`` first to avoid computing it twice.
    """
    kept_key = f"kept_{key}"
    content = struct(*[column(name) for name in df.columns if name != key]).alias(
        "content"
    )
    survivors_df = deduplicated_df.filter(col("copies") > 1).select(
        content, column(key).alias(kept_key)
    )
    joined_df = skew_aware_join(
        df.select(content, column(key)), survivors_df, "content", "inner"
    )
    return joined_df.filter(column(key) != column(kept_key)).drop("content")

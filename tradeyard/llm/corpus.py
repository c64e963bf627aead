"""Read text corpus tables and select training data from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tradeyard.functions.names import column
from tradeyard.llm.columns import sanitize_text
from tradeyard.runtime.session import estimate_size_bytes
from tradeyard.sources.tables import get_table_path

# Maximum number of labelled documents used to fit a classifier.
MAX_LABELLED_KEYS = 50_000
# A single file in this size range would be read by only one task, and is cheap to repartition.
_SINGLE_ROW_GROUP_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    if (
        estimate_size_bytes(df) in _SINGLE_ROW_GROUP_SIZE_RANGE
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def is_held_out(key: str, num_folds: int) -> Column:
    """Hold out one in ``num_folds`` keys by CRC-32 of the key string. Null keys are held out too."""
    return coalesce(crc32(column(key).cast("string")) % num_folds == 0, lit(True))


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str,
    *,
    most: int = MAX_LABELLED_KEYS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``text, label`` for up to ``most`` labelled keys, sampled by key hash.

    The limit keeps the labels small enough to broadcast, so no text is shuffled. Rows with a null
    key or label are ignored, duplicate labels count once, and keys with conflicting labels are
    dropped.
    """
    raw_labels_df = labels_df.select(
        column(key).alias("key"), column(label).cast("int").alias("label")
    )
    consistent_df = (
        raw_labels_df.dropna()
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sampled_df = (
        consistent_df.select("key", "label").orderBy(xxhash64("key"), "key").limit(most)
    )
    texts_df = docs_df.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    )
    return texts_df.join(broadcast(sampled_df), "key").select("text", "label")

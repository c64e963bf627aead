"""Column profiling, used to choose cleaning rules and a partition layout for a dataset."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, require_columns
from tradeyard.functions.sketches import approx_distinct_count, coalesce_for_sketches
from tradeyard.functions.text import folder_value

_MIN_FREQUENCY = 0.0001
_BUCKETS_PER_FREQUENT_VALUE = 20


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact statistics for each given string column, even if the input is empty.

    ``top_value`` is the most frequent non-null value; ties go to the smallest value.
    """
    require_columns(df, columns)
    value, frequency = col("value"), col("times")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("times")
    )
    unpivoted = _unpivot_columns(df, {name: column(name) for name in columns})
    counts = _count_values(unpivoted).unionByName(
        placeholders, allowMissingColumns=True
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    frequency_order = when(
        value.isNotNull(), struct((-frequency).alias("rarity"), value)
    )
    return counts.groupBy("column_name").agg(
        count_where(value.isNull()).alias("null_count"),
        count_where(value == "").alias("empty_count"),
        count_where(value.startswith(" ") | value.endswith(" ")).alias("padded_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        F.min(frequency_order)["value"].alias("top_value"),
        F.max(when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
    )


def find_frequent_values(
    df: DataFrame, exprs: Mapping[str, Column], support: float
) -> DataFrame:
    """Return ``column_name, value, times`` for values in at least a ``support`` fraction of rows.

    The result is exact, but avoids shuffling a column of unique values. The first pass counts rows
    per hash bucket. A frequent value always falls in a frequent bucket, so the second pass only
    counts the values in those buckets.
    """
    if not _MIN_FREQUENCY <= support <= 1:
        raise InvalidRequest(f"the share must lie between {_MIN_FREQUENCY} and 1")
    unpivoted = _unpivot_columns(df, exprs)
    num_buckets = math.ceil(len(exprs) * _BUCKETS_PER_FREQUENT_VALUE / support)
    hashed = unpivoted.withColumn(
        "bucket", pmod(xxhash64("column_name", "value"), lit(num_buckets))
    )
    is_frequent = col("times") / max(df.count(), 1) >= support
    # At most len(exprs) / support buckets can be frequent, which bounds the collect() below.
    frequent = (
        hashed.groupBy("bucket").agg(count("*").alias("times")).filter(is_frequent)
    )
    candidates = hashed.filter(
        col("bucket").isin([row.bucket for row in frequent.collect()])
    )
    return _count_values(candidates).filter(is_frequent)


def estimate_folder_counts(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the number of partition directories for each candidate list of partition columns.

    A single scan builds one fixed-size sketch per candidate. Nulls and empty strings count as one
    value because they are written to the same directory.
    """
    require_columns(df, {name for candidate in candidates for name in candidate})
    estimates = [
        struct(
            lit("/".join(partition_cols)).alias("candidate"),
            approx_distinct_count(*map(folder_value, partition_cols)).alias(
                "folder_count"
            ),
        )
        for partition_cols in candidates
    ]
    totals = coalesce_for_sketches(df).agg(
        array(*estimates).alias("estimates"), count("*").alias("line_count")
    )
    return totals.select(inline("estimates"), "line_count")


def get_partition_sizes(df: DataFrame) -> DataFrame:
    """Return ``partition_no, row_count`` for each non-empty Spark partition."""
    partition_ids = df.select(spark_partition_id().alias("partition_no"))
    return partition_ids.groupBy("partition_no").agg(count("*").alias("row_count"))


def _unpivot_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per input row and string column, so one scan covers all columns."""
    projected = df.select(*[expr.alias(name) for name, expr in exprs.items()])
    return projected.unpivot(
        [], [column(name) for name in exprs], "column_name", "value"
    )


def _count_values(unpivoted: DataFrame) -> DataFrame:
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("times"))

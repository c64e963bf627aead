import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support import assert_rows_equal, list_data_files
from tradeyard.runtime.session import session_settings
from tradeyard.sinks.buckets import file_bucket_id, create_bucketed_table


def test_skewed_bucket_within_partition_is_split_into_sorted_files(
    spark, table, target
):
    df = spark.range(0, 60_000, numPartitions=6).select(
        xxhash64("id").alias("amount"),
        when(col("id") % 100 == 0, col("id")).otherwise(7).alias("key"),
        lit("EUR").alias("ccy"),
    )
    layout = {
        "buckets": 3,
        "bucket_by": "key",
        "sort_by": ["amount"],
        "partition_by": ["ccy"],
    }
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        bucketed_df = create_bucketed_table(df, table, target, **layout)

    assert_rows_equal(
        bucketed_df.filter(file_bucket_id() != pmod(F.hash("key"), 3)), []
    )
    amounts_per_file = [
        pq.read_table(file)["amount"].to_pylist() for file in list_data_files(target)
    ]
    assert (
        sum(map(len, amounts_per_file)) == 60_000
        and max(map(len, amounts_per_file)) <= 10_000
    )
    assert all(amounts == sorted(amounts) for amounts in amounts_per_file)

from collections import Counter

from pyspark.sql.functions import col, when

from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_df,
    simulate_uncommitted_write,
)
from tradeyard.runtime.session import session_settings
from tradeyard.sinks.files import (
    append_load,
    write_csv,
    write_json_lines,
    write_parquet,
)
from tradeyard.sources.parquet_files import read_parquet


def count_files_per_folder(directory):
    return Counter(file.parent.name for file in list_data_files(directory))


def test_small_partitions_get_one_file_and_skewed_partition_is_split(spark, target):
    key = when(col("id") % 1000 < 2, col("id") % 1000).otherwise(9)
    df = spark.range(0, 100_000, numPartitions=10).withColumn("key", key)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        assert write_parquet(df, target, partition_by=["key"]).count() == 100_000
    file_counts = count_files_per_folder(target)
    assert (
        file_counts["key=0"] == file_counts["key=1"] == 1 and file_counts["key=9"] >= 5
    )


def test_single_csv_per_partition_starts_with_one_header(spark, target):
    rows = [(number, key) for number in range(50) for key in ("a", "", None)]
    df = make_df(spark, "number int, key string", rows).repartition(5)
    write_csv(df, target, partition_by=["key"], files=1)
    lines_per_file = [file.read_text().splitlines() for file in list_data_files(target)]
    assert [(lines[0], len(lines)) for lines in lines_per_file] == [
        ("number", 101),
        ("number", 51),
    ]


def test_empty_single_file_csv_has_header(spark, target):
    write_csv(make_df(spark, "a int, b string", []), target, files=1)
    assert [file.read_text() for file in list_data_files(target)] == ["a,b\n"]


def test_overwrite_drops_partitions_missing_from_new_data(spark, target):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for key in ("old", "new"):
            df = make_df(spark, "n int, key string", [(1, key)])
            write_csv(df, target, partition_by=["key"], mode="overwrite")
    assert list(count_files_per_folder(target)) == ["key=new"]


def test_append_ignores_uncommitted_files(spark, target):
    simulate_uncommitted_write(spark.range(1), target)
    assert_rows_equal(write_parquet(spark.range(1), target, mode="append"), [(0,)])


def test_rerunning_load_overwrites_only_that_load(spark, target):
    schema = "n int, key string"
    assert_rows_equal(read_parquet(spark, target, schema), [])
    for number in (1, 2, 1):
        append_load(
            make_df(spark, schema, [(number, "001")]), target, f"load{number}", ["key"]
        )
    assert_rows_equal(read_parquet(spark, target, schema), [(1, "001"), (2, "001")])


def test_json_lines_are_compact_and_omit_nulls(spark, target):
    df = make_df(spark, "a string, b string", [(' "æ"/🙂\t', ""), (None, None)])
    write_json_lines(df.coalesce(1), target)
    assert (
        list_data_files(target)[0].read_text() == '{"a":" \\"æ\\"/🙂\\t","b":""}\n{}\n'
    )

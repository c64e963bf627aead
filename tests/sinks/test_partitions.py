import shutil
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    with_failing_column,
    make_df,
    simulate_uncommitted_write,
    collect_rows,
    snapshot_files,
    stopped_at,
    write_files,
)
from tradeyard.catalog.entries import read_table
from tradeyard.errors import DataQualityError, InvalidRequest
from tradeyard.sinks.buckets import file_bucket_id, create_bucketed_table
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.table_folders import TableFolder
from tradeyard.sinks.tables import publish_table
from tradeyard.sinks.upserts import delete_keys

SCHEMA = "id int, ccy string"
ROWS = [(1, "EUR"), (2, "EUR"), (3, "it's/odd"), (4, None), (5, "DKK")]


@pytest.fixture
def stored(spark, table, target):
    publish_table(make_df(spark, SCHEMA, ROWS), table, target, ["ccy"])
    return PartitionedTable(spark, table)


def test_replaces_empties_or_adds_only_listed_partitions(spark, stored, target):
    dkk_snapshot = snapshot_files(Path(target, "ccy=DKK"))
    partitions = [("EUR",), ("it's/odd",), (None,), ("SEK",)]
    stored.replace_partitions(
        partitions, make_df(spark, SCHEMA, [(6, "EUR"), (7, "SEK")])
    )
    assert_rows_equal(stored.read(), [(5, "DKK"), (6, "EUR"), (7, "SEK")])
    assert snapshot_files(Path(target, "ccy=DKK")) == dkk_snapshot
    assert not Path(target, "_working_copy").exists()


def test_read_partitions_prunes_other_partitions(stored, target):
    # Deliberately corrupt these files so that the read fails if it opens them.
    for file in Path(target, "ccy=DKK").glob("part-*"):
        file.write_text("damaged on purpose")
    assert_rows_equal(
        stored.read_partitions([(None,), ("EUR",)]), [(1, "EUR"), (2, "EUR"), (4, None)]
    )


def test_failed_or_wrong_partition_rewrite_leaves_table_unchanged(spark, stored, table):
    with pytest.raises(Exception, match="broken input"):
        stored.replace_partitions(
            [("EUR",)], with_failing_column(make_df(spark, SCHEMA, [(6, "EUR")]), "id")
        )
    with pytest.raises(InvalidRequest, match="DKK"):
        stored.replace_partitions([("EUR",)], make_df(spark, SCHEMA, [(6, "DKK")]))
    assert_rows_equal(PartitionedTable(spark, table).read(), ROWS)


def test_next_run_completes_interrupted_partition_swap(spark, stored, table, target):
    with stopped_at(TableFolder, "_complete"):
        stored.replace_partitions([("EUR",)], stored.read().filter("id = 2"))
    # Worst-case crash point: the old partition is deleted but the new one is not yet moved in.
    shutil.rmtree(Path(target, "ccy=EUR"))
    assert_rows_equal(PartitionedTable(spark, table).read(), ROWS[1:])


def test_rows_appended_after_interrupted_swap_are_preserved(
    spark, stored, table, target
):
    with stopped_at(TableFolder, "_complete"):
        stored.replace_partitions([("EUR",)], stored.read().filter("id = 2"))
    publish_table(make_df(spark, SCHEMA, [(6, "EUR")]), table, target, ["ccy"])
    assert_rows_equal(stored.read(), [*ROWS[1:], (6, "EUR")])


def test_supports_special_characters_in_table_location(spark, table, tmp_path):
    location = tmp_path / "odd + 100%25 æ"
    for _ in range(2):
        publish_table(make_df(spark, SCHEMA, ROWS[:2]), table, str(location), ["ccy"])
    partitioned_table = PartitionedTable(spark, table)
    delete_keys(partitioned_table, "id", spark.range(2))
    assert_rows_equal(partitioned_table.read(), [(2, "EUR")] * 2)
    assert list(tmp_path.iterdir()) == [location]


@pytest.mark.parametrize("place", [".spark-staging-1234/ccy=EUR", "", "ccy=DKK"])
def test_delete_keys_fails_if_uncommitted_files_contain_key(
    spark, stored, target, place
):
    simulate_uncommitted_write(
        make_df(spark, "id int", [(2,)]), str(Path(target, place))
    )
    delete_keys(stored, "id", spark.range(9, 10))
    with pytest.raises(DataQualityError, match="killed write"):
        delete_keys(stored, "id", spark.range(2, 3))
    assert_rows_equal(stored.read(), [ROWS[0], *ROWS[2:]])


def test_delete_keys_fails_if_uncommitted_files_are_unreadable(spark, stored, target):
    write_files(
        Path(target), {".spark-staging-1234/part-0.parquet": "cut off on purpose"}
    )
    with pytest.raises(DataQualityError, match=".spark-staging-1234"):
        delete_keys(stored, "id", spark.range(2))


def test_delete_keys_preserves_bucketing(spark, table, target):
    df = make_df(spark, SCHEMA, ROWS)
    create_bucketed_table(
        df, table, target, buckets=3, bucket_by="id", partition_by=["ccy"]
    )
    rows_before = collect_rows(read_table(spark, table).select("id", file_bucket_id()))
    delete_keys(PartitionedTable(spark, table), "id", spark.range(2))
    result_df = read_table(spark, table).select("id", file_bucket_id())
    assert_rows_equal(result_df, [row for row in rows_before if row[0] != 1])

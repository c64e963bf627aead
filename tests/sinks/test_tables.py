import pytest

from tests.support import (
    assert_rows_equal,
    list_data_files,
    with_failing_column,
    make_df,
    simulate_uncommitted_write,
    stopped_at,
)
from tradeyard.catalog.entries import unregister_table, read_table, table_exists
from tradeyard.errors import DataQualityError, InvalidRequest
from tradeyard.sinks.files import write_parquet
from tradeyard.sinks.table_folders import TableFolder
from tradeyard.sinks.tables import (
    append_with_identity,
    create_table,
    insert_by_name,
    publish_table,
    restore_table,
)
from tradeyard.sinks.versioned import VersionedTable

SCHEMA = "id bigint, ccy string"


def test_table_supports_insert_by_name_and_restore_after_unregister(
    spark, table, target
):
    table_name = f"backoffice.{table}"
    create_table(
        spark, table_name, "id bigint, note string, ccy string", target, ["ccy"]
    )
    insert_by_name(make_df(spark, "ccy string, id int", [("EUR", 1)]), table_name)
    assert_rows_equal(read_table(spark, table_name), [(1, None, "EUR")])
    insert_by_name(make_df(spark, SCHEMA, [(2, "DKK")]), table_name, replace=True)
    assert_rows_equal(read_table(spark, table_name), [(2, None, "DKK")])

    unregister_table(spark, table_name)
    assert not table_exists(spark, table_name)
    with pytest.raises(InvalidRequest, match="already holds data"):
        create_table(spark, table_name, SCHEMA, target)
    assert restore_table(spark, table_name, target)
    assert_rows_equal(read_table(spark, table_name), [(2, None, "DKK")])


def test_different_rows_from_same_files_are_not_treated_as_retry(
    spark, tmp_path, table, target
):
    source_df = write_parquet(spark.range(4), str(tmp_path / "numbers"))
    with stopped_at(TableFolder, "_complete"):
        publish_table(source_df.filter("id < 2"), table, target)
    publish_table(source_df.filter("id >= 2"), table, target)
    assert_rows_equal(
        publish_table(source_df.filter("id < 2"), table, target),
        [(0,), (1,), (2,), (3,)],
    )


def test_load_adds_columns_and_partitions_without_rewriting_files(spark, table, target):
    publish_table(make_df(spark, SCHEMA, [(1, "EUR")]), table, target, ["ccy"])
    original_files = {file: file.read_bytes() for file in list_data_files(target)}
    new_df = make_df(
        spark, "guid string, ccy string, id bigint", [("g", "DKK", 2), ("h", None, 3)]
    )
    evolved_df = publish_table(new_df, table, target, ["ccy"]).select(
        "id", "ccy", "guid"
    )
    assert_rows_equal(evolved_df, [(1, "EUR", None), (2, "DKK", "g"), (3, None, "h")])
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    assert all(file.read_bytes() == content for file, content in original_files.items())


def test_load_rejects_type_partitioning_or_location_change(spark, table, target):
    df = make_df(spark, SCHEMA, [(1, "EUR")])
    publish_table(df, table, target, ["ccy"])
    with pytest.raises(InvalidRequest, match="from bigint to string"):
        publish_table(
            make_df(spark, "new int, id string, ccy string", []), table, target, ["ccy"]
        )
    with pytest.raises(InvalidRequest, match="partitioned by"):
        publish_table(df, table, target)
    with pytest.raises(InvalidRequest, match="lies in"):
        publish_table(df, table, f"{target}-other", ["ccy"])
    assert_rows_equal(read_table(spark, table), [(1, "EUR")])


def test_failed_initial_load_does_not_create_table(spark, table, target):
    df = make_df(spark, SCHEMA, [(1, "EUR")])
    with pytest.raises(Exception, match="broken input"):
        publish_table(with_failing_column(df, "id"), table, target)
    assert not table_exists(spark, table)
    assert_rows_equal(publish_table(df, table, target), [(1, "EUR")])


def test_uncommitted_files_are_never_published(spark, table, target):
    df = make_df(spark, SCHEMA, [(1, "EUR")])
    for load_count in (1, 2):
        simulate_uncommitted_write(df, target)
        assert_rows_equal(publish_table(df, table, target), [(1, "EUR")] * load_count)


def test_identity_keys_start_at_one_and_continue_across_loads(spark, table, target):
    create_table(spark, table, SCHEMA, target)
    for batch in ([(9, "b"), (4, "a")], [(1, "c")]):
        append_with_identity(
            make_df(spark, "line int, ccy string", batch), table, "id", ["line"]
        )
    assert_rows_equal(read_table(spark, table), [(1, "a"), (2, "b"), (3, "c")])

    insert_by_name(make_df(spark, SCHEMA, [(3, "by another writer")]), table)
    with pytest.raises(DataQualityError, match="repeated values of id"):
        append_with_identity(make_df(spark, "line int", [(1,)]), table, "id", ["line"])


def test_versioned_table_replace_is_atomic_and_idempotent(spark, target):
    versioned_table = VersionedTable(spark, target, SCHEMA)
    row_df = make_df(spark, SCHEMA, [(1, "EUR")])
    for load_id in ("a", "a", "b", "c", "d", "d"):
        versioned_table.replace(versioned_table.read().union(row_df), load_id)
    with pytest.raises(Exception, match="broken input"):
        versioned_table.replace(with_failing_column(row_df, "id"), "e")
    assert_rows_equal(VersionedTable(spark, target, SCHEMA).read(), [(1, "EUR")] * 4)

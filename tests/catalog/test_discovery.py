import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import count

from tests.support import assert_rows_equal, make_df, work_done, write_files
from tradeyard.catalog.csv_datasets import (
    discover_csv_datasets,
    infer_column_types,
    cast_to_inferred_types,
)
from tradeyard.catalog.entries import read_table
from tradeyard.catalog.json_datasets import discover_item_schema, discover_json_datasets
from tradeyard.sources.csv_format import MULTILINE_CSV


def test_inferred_type_fits_all_values(spark):
    cases = [
        ("bigint", ["+1", "-007", None]),
        ("double", ["1", " 2", None]),
        ("double", ["1", "9223372036854775808", None]),
        ("double", ["1.5E6", "NaN", "-Infinity"]),
        ("timestamp", ["2021-01-02T03:04:05Z", "2021-01-02T03:04:05.6", None]),
        ("string", ["2021-01-02T03:04:05Z", "2021-02-30T03:04:05Z", None]),
        ("string", ["2021-01-02", None, None]),
        ("string", ["1", "2021-01-02T03:04:05Z", None]),
        ("string", ["1", "1d", None]),
        ("string", [None, None, None]),
    ]
    schema = ", ".join(f"c{i} string" for i in range(len(cases)))
    rows = list(zip(*[values for _, values in cases]))
    inferred = infer_column_types(make_df(spark, schema, [rows[0]] * 5000 + rows))
    assert [column.data_type for column in inferred] == [
        data_type for data_type, _ in cases
    ]


def test_keep_as_text_columns_are_not_cast(spark):
    df = make_df(spark, "key string, size string", [("007", "007")])
    assert_rows_equal(cast_to_inferred_types(df, keep_as_text=["key"]), [("007", 7)])


def test_registers_csv_datasets_and_updates_them_on_rerun(spark, tmp_path, table):
    files = {
        "Trade-Files/ccy=EUR/a.csv": "amount,at\n1,2021-01-02T03:04:05Z\n,\n",
        "cars/2021/a.csv": 'make\n"two\nlines"\n',
    }
    root = write_files(tmp_path, files)
    assert_rows_equal(
        discover_csv_datasets(spark, root, table, MULTILINE_CSV),
        [
            ("Trade-Files", "amount", "bigint", False, 1, 2),
            ("Trade-Files", "at", "timestamp", False, 1, 2),
            ("Trade-Files", "ccy", "string", True, 2, 2),
            ("cars", "make", "string", False, 1, 1),
        ],
    )
    write_files(tmp_path, {"Trade-Files/ccy=DKK/b.csv": "amount,at\n2.5,\n"})
    discover_csv_datasets(spark, root, table, MULTILINE_CSV)
    assert spark.sql(f"SHOW TABLES LIKE '{table}*'").count() == 2
    assert_rows_equal(
        read_table(spark, f"{table}trade_files"),
        [
            (1.0, datetime(2021, 1, 2, 3, 4, 5), "EUR"),
            (None, None, "EUR"),
            (2.5, None, "DKK"),
        ],
    )


def test_table_non_null_counts_match_discovery_counts(spark, tmp_path, table):
    numbers = ["inf", "nan", "-infinity", "+INF", " 1e3\t", "5.", "NaN"]
    timestamps = [
        "2021-01-01T10:00Z",
        "2021-01-01 10:00",
        "2021-01-01T10:00:00.123456789+0130",
    ] * 3
    lines = [
        f"{number},{timestamp},+07" for number, timestamp in zip(numbers, timestamps)
    ]
    root = write_files(tmp_path, {"d/a.csv": "\n".join(["x,at,n", *lines])})
    profile_df = discover_csv_datasets(spark, root, table).select(
        "data_type", "filled_count"
    )
    assert_rows_equal(profile_df, [("double", 7), ("timestamp", 7), ("bigint", 7)])
    assert_rows_equal(
        read_table(spark, f"{table}d").agg(*map(count, ["x", "at", "n"])), [(7, 7, 7)]
    )


def test_table_reads_mixed_line_endings_and_quoted_newlines(spark, tmp_path, table):
    content = '\ufeffnote,id\n"a\r\nb",1\r\n \nc,2\rd,\r\n'
    root = write_files(
        tmp_path, {"d/ccy=EUR/a.csv": content, "d/ccy=DKK/a.csv": '"note",id\n'}
    )
    profile_df = discover_csv_datasets(spark, root, table, MULTILINE_CSV)
    assert_rows_equal(
        profile_df.select("filled_count", "row_count"), [(3, 3), (2, 3), (3, 3)]
    )
    expected = [("a\r\nb", 1, "EUR"), ("c", 2, "EUR"), ("d", None, "EUR")]
    assert_rows_equal(read_table(spark, f"{table}d"), expected)


@pytest.mark.parametrize(
    ("content", "problem"),
    [("a,b\n1,2,3\n", "malformed line"), ("b,a\n1,2\n", "another header")],
)
def test_late_invalid_file_only_fails_reads_of_its_partition(
    spark, tmp_path, table, content, problem
):
    root = write_files(
        tmp_path, {f"d/ccy={ccy}/a.csv": "a,b\n1,2\n" for ccy in ("DKK", "EUR")}
    )
    discover_csv_datasets(spark, root, table, MULTILINE_CSV)
    write_files(tmp_path, {"d/ccy=DKK/late.csv": content})
    spark.catalog.refreshTable(f"{table}d")
    assert_rows_equal(
        read_table(spark, f"{table}d").filter("ccy = 'EUR'"), [(1, 2, "EUR")]
    )
    with pytest.raises(Exception, match=problem):
        read_table(spark, f"{table}d").count()


def test_merges_schema_across_all_items(spark, tmp_path, table):
    # The two invalid lines are synthetic test data.
    lines = [
        '{"n": 1, "x": 1, "mixed": 1, "venue": {"fee": 2, "desk": {"open": true}}, "none": null}',
        '{"n": "first", "n": 2, "x": 0.5, "mixed": "1", "tags": [{"unopened": 1}], "venue": null}',
        '{"n": 3',
        "17",
    ]
    export_dir = write_files(tmp_path / "export", {"a/items.json": "\n".join(lines)})
    assert_rows_equal(
        discover_item_schema(spark, export_dir, table),
        [
            ("n", "bigint", 2),
            ("x", "double", 2),
            ("mixed", "string", 2),
            ("none", "string", 0),
            ("tags", "array", 1),
            ("venue", "struct", 1),
            ("venue.fee", "bigint", 1),
            ("venue.desk", "struct", 1),
            ("venue.desk.open", "boolean", 1),
        ],
    )
    items_df = read_table(spark, f"{table}export").select(
        "x", "mixed", "venue.desk.open"
    )
    assert_rows_equal(items_df, [(1.0, "1", True), (0.5, "1", None)])


def test_fields_differing_only_in_case_become_separate_typed_columns(
    spark, tmp_path, table
):
    item = '{"id": 1, "ID": "a", "id_2": true, "": 0.5, "in": {"x": 1, "X": 2}}'
    export_dir = write_files(tmp_path / "export", {"items.json": item})
    paths_df = discover_item_schema(spark, export_dir, table).filter(
        "lower(path) = 'id'"
    )
    assert_rows_equal(paths_df, [("id", "bigint", 1), ("ID", "string", 1)])
    items_df = read_table(spark, f"{table}export").select(
        "_2", "ID", "id_3", "id_2", "in.X", "in.x_2"
    )
    assert_rows_equal(items_df, [(0.5, "a", 1, True, 2, 1)])


def test_wide_nested_schema_keeps_typed_columns(spark, tmp_path, table):
    item = {f"group{i}": {f"field{j}": j for j in range(100)} for i in range(100)}
    export_dir = write_files(tmp_path / "export", {"items.json": json.dumps(item)})
    assert discover_item_schema(spark, export_dir, table).count() == 10_100
    assert_rows_equal(
        read_table(spark, f"{table}export").select("group99.field42"), [(42,)]
    )


def test_registers_json_array_files_with_one_row_per_record(
    spark, tmp_path, table, target
):
    # The truncated file and the string containing a JSON object are synthetic test data.
    files = {
        "People/a.json": '[\n {"name": "A", "home": {"zip": 1}},\n 7, "{\\"name\\": 1}", {}\n]',
        "People/deep/b.json": '{"name": null, "home": {"zip": 15.0}}',
        "People/cut.json": '[{"name": "lost"}, {',
    }
    root = write_files(tmp_path / "root", files)
    discover_json_datasets(spark, root, table, target)
    assert_rows_equal(
        discover_json_datasets(spark, root, table, target),
        [
            ("People", "name", "string", 1, 3),
            ("People", "home", "struct", 2, 3),
            ("People", "home.zip", "double", 2, 3),
        ],
    )
    people_df = read_table(spark, f"{table}people").select("name", "home.zip")
    assert_rows_equal(people_df, [("A", 1.0), (None, None), (None, 15.0)])
    [(corrupt_file,)] = spark.read.parquet(f"{target}/People").collect()
    assert (
        corrupt_file.endswith("cut.json")
        and spark.sql(f"SHOW TABLES LIKE '{table}*'").count() == 1
    )


def test_small_files_are_scanned_once_with_few_tasks(spark, tmp_path, table):
    body = json.dumps([{"name": "x" * 1000}])
    root = write_files(
        tmp_path / "root", {f"people/{n}.json": body for n in range(1000)}
    )
    with work_done(spark) as metrics:
        profile_df = discover_json_datasets(spark, root, table)
    assert_rows_equal(profile_df, [("people", "name", "string", 1000, 1000)])
    assert 0 < metrics["tasks"] < 30 and metrics["bytes_read"] < 1.5 * 1000 * len(body)

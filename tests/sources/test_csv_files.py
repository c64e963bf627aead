import gzip

import pytest

from tests.awkward_tables import TEXTS
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    write_files,
)
from tradeyard.errors import InvalidRequest
from tradeyard.runtime.session import session_settings
from tradeyard.sinks.files import write_csv
from tradeyard.sources import first_lines
from tradeyard.sources.csv_files import (
    IS_MALFORMED,
    SOURCE_LOCATION,
    read_csv,
    read_headerless_csv,
    read_partitioned_csv,
)
from tradeyard.sources.csv_format import MULTILINE_CSV, STANDARD_CSV, CsvFormat
from tradeyard.sources.line_numbers import numbered_lines

parametrize_csv_modes = pytest.mark.parametrize(
    "csv_format", [STANDARD_CSV, MULTILINE_CSV], ids=["lines", "multiline"]
)


@pytest.fixture
def files_count_as_large(spark):
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_settings):
        yield


def test_reads_files_recursively_as_raw_strings(spark, tmp_path):
    files = {
        "a.csv": "x,y\n 007, null\n",
        "deep/er/b.csv": 'x,y\r\n"",\r\n"a ""b"", c",\\\r\n',
    }
    df = read_csv(spark, write_files(tmp_path / "in [1]", files))
    assert df.dtypes == [("x", "string"), ("y", "string")]
    assert_rows_equal(df, [(" 007", " null"), (None, None), ('a "b", c', "\\")])


def test_reads_custom_dialect(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": "x;y\n'a;\\'b';2\n"})
    dialect = CsvFormat(separator=";", quote="'", escape="\\")
    assert_rows_equal(
        read_csv(spark, source_dir, csv_format=dialect, types={"y": "int"}),
        [("a;'b", 2)],
    )


@parametrize_csv_modes
def test_fails_when_header_does_not_match_schema(spark, tmp_path, csv_format):
    source_dir = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    for schema in ("x int, y int", "y int, x int"):
        with pytest.raises(Exception, match="header"):
            read_csv(spark, source_dir, schema, csv_format).collect()


@parametrize_csv_modes
@pytest.mark.parametrize(
    "few_files", [0, 256], ids=["headers by tasks", "headers directly"]
)
def test_columns_are_matched_by_name(
    spark, tmp_path, monkeypatch, csv_format, few_files
):
    monkeypatch.setattr(first_lines, "FEW_FILES", few_files)
    files = {
        "a 100%.csv": "\ufeffx,y\n1,2\nx,y\n",
        "b.csv": '\n"y",z,x\n4,5,3\n',
        "empty.csv": "",
    }
    source_dir = write_files(tmp_path, files)
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"z\n6\n"))
    df = read_csv(spark, source_dir, None, csv_format).select("x", "y", "z")
    assert_rows_equal(
        df, [("1", "2", None), ("x", "y", None), ("3", "4", "5"), (None, None, "6")]
    )


@parametrize_csv_modes
@pytest.mark.usefixtures("files_count_as_large")
def test_small_file_parses_identically_alone_and_with_large_file(
    spark, tmp_path, csv_format
):
    small_file = {"small.csv": 'x,y\na,1\nb,2\r\n  \n\n5" disk,"3"\r\nd,4\re,5'}
    expected = [("a", "1"), ("b", "2"), ('5" disk', "3"), ("d", "4"), ("e", "5")]
    assert_rows_equal(
        read_csv(spark, write_files(tmp_path, small_file), None, csv_format), expected
    )
    source_dir = write_files(tmp_path, {"large.csv": "x,y\n" + "z,0\n" * 5000})
    assert_rows_equal(
        read_csv(spark, source_dir, None, csv_format), expected + [("z", "0")] * 5000
    )


def test_rejects_missing_source_path(spark, target):
    with pytest.raises(InvalidRequest, match="does not exist"):
        read_csv(spark, target)


@parametrize_csv_modes
@pytest.mark.parametrize(
    "line", ["private", "private,1,2", '"private,1', 'private,"1', '"private"x,1']
)
def test_malformed_record_fails_job_unless_captured_in_column(
    spark, tmp_path, csv_format, line
):
    # The malformed line is synthetic test data.
    source_dir = write_files(
        tmp_path, {"damaged.csv": f'x,y\nfine,1\n{line}\nnext,2\n"last",3\n'}
    )
    with pytest.raises(Exception, match="malformed line in .*damaged.csv") as exc_info:
        read_csv(spark, source_dir, None, csv_format).count()
    assert "private" not in str(exc_info.value)
    valid_rows = [("fine", "1", None), ("next", "2", None), ("last", "3", None)]
    df = read_csv(spark, source_dir, None, csv_format, extra=[IS_MALFORMED])
    assert_rows_equal(df, [*valid_rows, (None, None, line)])


def test_unparseable_value_is_null_unless_strict(spark, tmp_path):
    source_dir = write_files(tmp_path, {"damaged.csv": "x,y\nfine,1\nprivate,one\n"})
    assert_rows_equal(
        read_csv(spark, source_dir, types={"y": "int"}),
        [("fine", 1), ("private", None)],
    )
    with pytest.raises(Exception, match="malformed line in .*damaged.csv") as exc_info:
        read_csv(
            spark, source_dir, None, CsvFormat(strict=True), types={"y": "int"}
        ).collect()
    assert "private" not in str(exc_info.value)


@pytest.mark.usefixtures("files_count_as_large")
@pytest.mark.parametrize(
    ("text", "is_split"), [('5" a', True), ("a\nb", False), ("a\rb", False)]
)
def test_large_file_is_split_unless_multiline(spark, target, text, is_split):
    rows = [(str(i), text if i % 500 == 0 else "plain") for i in range(2000)]
    write_csv(make_df(spark, "x string, y string", rows), target, files=1)
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    df = read_csv(spark, target, None, CsvFormat(multiline=not is_split))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before
    assert (df.rdd.getNumPartitions() > 1) == is_split and get_physical_plan(df).count(
        "FileScan"
    ) == 1
    assert_rows_equal(df, rows)
    assert_rows_equal(df.select("y"), [row[1:] for row in rows])
    assert df.count() == 2000


@pytest.mark.usefixtures("files_count_as_large")
@pytest.mark.parametrize("files", [None, 1])
@pytest.mark.parametrize(
    "texts", [TEXTS, [t for t in TEXTS if t and t.isprintable()]], ids=len
)
def test_edge_case_strings_round_trip(spark, target, files, texts):
    rows = [(text, text) for text in texts]
    write_csv(
        make_df(spark, "trade_type string, `a,b` string", rows), target, files=files
    )
    df = read_csv(spark, target, None, CsvFormat(multiline=texts == TEXTS))
    assert df.columns == ["trade_type", "a,b"]
    assert_rows_equal(df, [(text or None, text or None) for text in texts])


def test_partition_values_are_read_as_strings(spark, tmp_path):
    files = {
        "day=001/ccy= EUR/a.csv": "x\n1\n",
        "day=a%2Fb/ccy=__HIVE_DEFAULT_PARTITION__/a.csv": "x\n2\n",
    }
    df = read_partitioned_csv(spark, write_files(tmp_path, files))
    assert_rows_equal(df, [("1", "001", " EUR"), ("2", "a/b", None)])


def test_headerless_csv_reads_null_markers_as_null(spark, tmp_path):
    df = read_headerless_csv(
        spark, write_files(tmp_path, {"a.csv": "NA,, null,  ,01\n"})
    )
    assert df.columns == ["c0", "c1", "c2", "c3", "c4"]
    assert_rows_equal(df, [(None, None, " null", "  ", "01")])


def test_headerless_csv_keeps_extra_fields_or_fails_if_width_exceeded(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": "a,b\n,c,d,e\n"})
    assert_rows_equal(
        read_headerless_csv(spark, source_dir),
        [("a", "b", None, None), (None, "c", "d", "e")],
    )
    with pytest.raises(Exception, match="malformed line"):
        read_headerless_csv(spark, source_dir, width=3).collect()


@pytest.mark.usefixtures("files_count_as_large")
def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    line_ranges = {
        "a.csv": range(3),
        "b/a.csv": range(3, 3000),
        "c.csv": range(3000, 3600),
    }
    files = {
        name: "n\n" + "".join(f"{n}\n" for n in numbers)
        for name, numbers in line_ranges.items()
    }
    source_df = read_csv(
        spark, write_files(tmp_path, files), "n int", extra=[SOURCE_LOCATION]
    )
    with numbered_lines(source_df) as numbered_df:
        assert sorted(collect_rows(numbered_df)) == [(n, n) for n in range(3600)]

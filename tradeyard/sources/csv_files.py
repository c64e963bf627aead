"""Lossless CSV readers that preserve whitespace, quotes and line breaks. Empty fields are null.

Parsing does not depend on a file's size or on the other files being read. A record with invalid
quoting or the wrong field count is *malformed*: it either fails the job or is returned to the
caller, and is never truncated. Large files are split across tasks unless the format is multiline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tradeyard.errors import InvalidRequest
from tradeyard.functions.evaluation import pushdown_barrier
from tradeyard.functions.names import column, quoted, quote_table_name, sql_text
from tradeyard.functions.text import blank_to_null
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import session_settings
from tradeyard.schemas import Schema, as_struct
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.first_lines import group_files_by_first_line
from tradeyard.sources.parquet_files import create_empty_df

# Optional metadata columns: a row's source ``file`` and split ``start`` offset, and the raw text
# of a malformed record, whose data columns are then null.
SOURCE_LOCATION = "_place"
IS_MALFORMED = "_misshapen"
# The content column of a text table that has one row per file.
CONTENT = "_content"

_RECORD, _FIELDS = "_record", "_fields"
_MAX_LAYOUTS = 100
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A line never contains a carriage return, so these options make Spark read it as a single field.
_WHOLE_LINE_OPTIONS = {
    "sep": "\r",
    "quote": "\r",
    "escape": "\r",
    "enforceSchema": "false",
}


class _HeaderLayout(NamedTuple):
    """A group of files with the same header line, and their column names."""

    paths: Sequence[str]
    header: str | None
    names: Sequence[str]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    *,
    types: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Recursively read all CSV files under ``paths``.

    With a schema, every file must have exactly those columns. Without one, headers are merged by
    name and missing columns are null; headerless files get ``c0``, ``c1`` and so on. These columns
    are strings unless listed in ``types``.

    Args:
        required: columns that every file must have; used as the schema if there are no files.
        extra: metadata columns to add, any of ``SOURCE_LOCATION`` and ``IS_MALFORMED``. With the
            latter, malformed records do not fail the job.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if schema is not None:
        types = {field.name: field.dataType for field in as_struct(schema)}
        layouts = [_validate_declared_layout(spark, paths, list(types), csv_format)]
    else:
        layouts = _discover_layouts(spark, paths, csv_format, required)
    raw_df = _read(spark, layouts, [], csv_format, recursiveFileLookup="true")
    return _cast_and_validate(raw_df, types or {}, csv_format, extra)


def read_partitioned_csv(
    spark: SparkSession,
    folder: str,
    schema: Schema | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    *,
    only: Mapping[str, str | None] | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read a Hive-style partitioned dataset, exposing its ``key=value`` folders as columns.

    Without a schema all columns are strings, so a partition value like 001 keeps its leading zeros.
    ``only`` filters on the leading partition columns, in order; other partitions are neither read
    nor listed.
    """
    partition_path = filesystem.build_partition_path(folder, only or {})
    is_partition_missing = filesystem.exists(spark, folder) and not filesystem.exists(
        spark, partition_path
    )
    sample_file = (
        None
        if is_partition_missing
        else filesystem.find_any_data_file(spark, partition_path)
    )
    if sample_file is None and schema is None and only:
        return read_partitioned_csv(spark, folder, None, csv_format, extra=extra).limit(
            0
        )
    if sample_file is None and schema is not None:
        null_location = lit(None).cast("struct<file: string, start: bigint>")
        metadata_cols = {
            SOURCE_LOCATION: null_location,
            IS_MALFORMED: lit(None).cast("string"),
        }
        return create_empty_df(spark, schema).withColumns(
            {name: metadata_cols[name] for name in extra}
        )

    partition_cols = (
        _parse_partition_keys(spark, folder, sample_file) if sample_file else []
    )
    types = {field.name: field.dataType for field in as_struct(schema or StructType())}
    if types:
        data_cols = [name for name in types if name not in partition_cols]
        layouts = [
            _validate_declared_layout(spark, [partition_path], data_cols, csv_format)
        ]
    else:
        layouts = _discover_layouts(spark, [partition_path], csv_format)
    raw_df = _read(spark, layouts, partition_cols, csv_format, basePath=folder)
    typed_df = _cast_and_validate(raw_df, types, csv_format, extra)
    column_names = list(types) or sorted(
        typed_df.drop(*extra).columns, key=lambda name: name in partition_cols
    )
    return typed_df.select(*map(column, [*column_names, *extra]))


def read_headerless_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    width: int | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    *,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read positional string columns, converting empty fields and markers such as N/A to null.

    A record may have fewer than ``width`` fields, but one with more is malformed. ``width``
    defaults to the maximum field count in the data, which costs an extra scan.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    csv_format = replace(csv_format, header=False)
    column_names = _positional_column_names(
        width or _get_max_field_count(spark, paths, csv_format)
    )
    schema = StructType([StructField(name, StringType()) for name in column_names])
    df = read_csv(spark, paths, schema, csv_format, extra=extra)
    return df.withColumns({name: blank_to_null(name) for name in column_names})


def get_partition_keys(spark: SparkSession, folder: str) -> list[str]:
    """Return the partition column names of a Hive-style dataset, outermost first."""
    sample_file = filesystem.find_any_data_file(spark, folder)
    return _parse_partition_keys(spark, folder, sample_file) if sample_file else []


def get_columns_by_header(
    spark: SparkSession, folder: str, csv_format: CsvFormat = STANDARD_CSV
) -> dict[str | None, tuple[str, ...]]:
    """Map each distinct header line of the files under ``folder`` to its column names."""
    return {
        layout.header: tuple(layout.names)
        for layout in _discover_layouts(spark, [folder], csv_format)
    }


def build_whole_files_sql(
    table: str,
    headers: Sequence[str | None],
    column_names: Sequence[str],
    partition_cols: Sequence[str],
    csv_format: CsvFormat,
) -> str:
    """Build a query that parses a table of ``CONTENT`` and partition columns like ``read_csv``.

    The query fails on a malformed record or on a file whose header is not in ``headers``.
    """
    partition_cols_sql = "".join(f", {quoted(name)}" for name in partition_cols)
    posexplode_sql = (
        f"posexplode({csv_format.records_sql(CONTENT)}) AS (_no, {_RECORD})"
    )
    records_sql = (
        f"(SELECT {posexplode_sql}{partition_cols_sql} FROM {quote_table_name(table)})"
    )
    if csv_format.header:
        is_expected_header = f"{_RECORD} IN ({', '.join(map(sql_text, headers))})"
        records_sql += (
            f" WHERE CASE WHEN _no > 0 THEN true WHEN {is_expected_header} THEN false"
            f" ELSE raise_error({sql_text(f'another header in {table}')}) END"
        )
    fields_sql = f"explode(array({csv_format.fields_sql(_RECORD)})) AS {_FIELDS}"
    values_sql = ", ".join(_column_values_sql(column_names, csv_format))
    error_sql = f"raise_error({sql_text(f'malformed line in {table}')})"
    return (
        f"SELECT {values_sql}{partition_cols_sql} FROM (SELECT {fields_sql}{partition_cols_sql} FROM {records_sql}) "
        f"WHERE if({_field_count_check_sql(column_names, csv_format)}, true, {error_sql})"
    )


def _parse_partition_keys(
    spark: SparkSession, folder: str, file_path: str
) -> list[str]:
    segments = file_path.removeprefix(filesystem.qualify_path(spark, folder)).split(
        "/"
    )[:-1]
    return [
        unquote(segment.partition("=")[0]) for segment in segments if "=" in segment
    ]


def _validate_declared_layout(
    spark: SparkSession,
    paths: list[str],
    column_names: list[str],
    csv_format: CsvFormat,
) -> _HeaderLayout:
    """Validate one file's header against ``column_names``; the scan checks the rest against it."""
    sample_files = [
        sample_file
        for path in paths
        if (sample_file := filesystem.find_any_data_file(spark, path))
    ]
    header = (
        filesystem.first_line(spark, sample_files[0])
        if sample_files and csv_format.header
        else None
    )
    actual_names = column_names if header is None else csv_format.column_names(header)
    if list(map(str.lower, actual_names)) != list(map(str.lower, column_names)):
        raise InvalidRequest(
            f"the header of {sample_files[0]} does not list the columns {column_names}"
        )
    return _HeaderLayout(paths, header, column_names)


def _discover_layouts(
    spark: SparkSession,
    paths: list[str],
    csv_format: CsvFormat,
    required: Sequence[str] = (),
) -> list[_HeaderLayout]:
    if missing_paths := [path for path in paths if not filesystem.exists(spark, path)]:
        raise InvalidRequest(f"{missing_paths[0]} does not exist")
    if not csv_format.header:
        return [
            _HeaderLayout(
                paths,
                None,
                _positional_column_names(
                    _get_max_field_count(spark, paths, csv_format)
                ),
            )
        ]
    files_by_header = group_files_by_first_line(spark, paths)
    if not files_by_header and not required:
        raise InvalidRequest(f"there is no file to take the columns from in {paths}")
    if len(files_by_header) > _MAX_LAYOUTS:
        raise InvalidRequest(
            f"{len(files_by_header)} different first lines cannot all be headers"
        )
    layouts = [
        _HeaderLayout(
            files if len(files_by_header) > 1 else paths,
            header,
            csv_format.column_names(header),
        )
        for header, files in files_by_header.items()
    ]
    for layout in layouts:
        if missing_cols := [name for name in required if name not in layout.names]:
            raise InvalidRequest(
                f"the header of {files_by_header[layout.header][0]} lacks {missing_cols}"
            )
    widest_first = sorted(layouts, key=lambda layout: -len(layout.names))
    return widest_first or [_HeaderLayout(paths, None, required)]


def _positional_column_names(width: int) -> list[str]:
    return [f"c{position}" for position in range(width)]


def _get_max_field_count(
    spark: SparkSession, paths: list[str], csv_format: CsvFormat
) -> int:
    records_df = _read_raw_records(
        spark,
        _HeaderLayout(paths, None, ()),
        [],
        csv_format,
        recursiveFileLookup="true",
    )
    return (
        records_df.agg(F.max(array_size(expr(csv_format.fields_sql(_RECORD))))).first()[
            0
        ]
        or 1
    )


def _read_raw_records(
    spark: SparkSession,
    layout: _HeaderLayout,
    partition_cols: list[str],
    csv_format: CsvFormat,
    **options: str,
) -> DataFrame:
    """Return the raw text of each data record with its partition columns and source location."""
    globs = [filesystem.escape_glob(path) for path in layout.paths]
    # Spark validates each file's header against the schema, so use the header as the column name.
    record_col = _RECORD if csv_format.multiline else layout.header or _RECORD
    schema = StructType(
        [StructField(field, StringType()) for field in (record_col, *partition_cols)]
    )
    reader = spark.read.schema(schema).options(**options)
    # By default Spark runs one listing task per folder, whose overhead exceeds the listing itself.
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        if csv_format.multiline:
            scan_df = reader.text(globs, wholetext=True)
        else:
            scan_df = reader.options(**_WHOLE_LINE_OPTIONS).csv(
                globs, header=csv_format.header
            )

    file_path = col("_metadata.file_path")
    record = column(record_col)
    location = struct(
        file_path.alias("file"), col("_metadata.file_block_start").alias("start")
    )
    passthrough_cols = [*map(column, partition_cols), location.alias(SOURCE_LOCATION)]
    if not csv_format.multiline:
        return scan_df.select(record.alias(_RECORD), *passthrough_cols)
    records_array = expr(csv_format.records_sql(_RECORD))
    records_df = scan_df.select(
        posexplode(records_array).alias("_no", _RECORD), *passthrough_cols
    )
    if csv_format.header:
        is_expected_header = col(_RECORD) == lit(layout.header)
        is_data = when(col("_no") > 0, True).when(is_expected_header, False)
        records_df = records_df.filter(
            is_data.otherwise(_raise_file_error("another header in "))
        )
    return records_df.drop("_no")


def _read(
    spark: SparkSession,
    layouts: list[_HeaderLayout],
    partition_cols: list[str],
    csv_format: CsvFormat,
    **options: str,
) -> DataFrame:
    """Return string fields, partition columns, ``SOURCE_LOCATION`` and ``IS_MALFORMED``."""

    def parse_layout(layout: _HeaderLayout) -> DataFrame:
        records_df = _read_raw_records(
            spark, layout, partition_cols, csv_format, **options
        )
        value_exprs = _column_values_sql(layout.names, csv_format)
        malformed_expr = f"if({_field_count_check_sql(layout.names, csv_format)}, NULL, {_RECORD}) AS {IS_MALFORMED}"
        fields_df = records_df.withColumn(
            _FIELDS, pushdown_barrier(expr(csv_format.fields_sql(_RECORD)))
        )
        return fields_df.selectExpr(
            *value_exprs, *map(quoted, partition_cols), SOURCE_LOCATION, malformed_expr
        )

    def union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.unionByName(right_df, allowMissingColumns=True)

    return reduce(union_by_name, map(parse_layout, layouts))


def _field_count_check_sql(column_names: Sequence[str], csv_format: CsvFormat) -> str:
    return f"array_size({_FIELDS}) {'=' if csv_format.header else '<='} {len(column_names)}"


def _column_values_sql(column_names: Sequence[str], csv_format: CsvFormat) -> list[str]:
    has_valid_field_count = _field_count_check_sql(column_names, csv_format)
    return [
        f"if({has_valid_field_count}, {csv_format.value_sql(f'get({_FIELDS}, {index})')}, NULL) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    ]


def _cast_and_validate(
    df: DataFrame,
    types: Mapping[str, DataType | str],
    csv_format: CsvFormat,
    extra: Sequence[str],
) -> DataFrame:
    """Cast columns to ``types`` and fail on invalid records, regardless of later column pruning."""
    cast_cols = {
        name: column(name).try_cast(data_type)
        for name, data_type in types.items()
        if name in df.columns and data_type != StringType()
    }
    error_conditions = [] if IS_MALFORMED in extra else [col(IS_MALFORMED).isNotNull()]
    if csv_format.strict:
        error_conditions += [
            column(name).isNotNull() & value.isNull()
            for name, value in cast_cols.items()
        ]
    if error_conditions:
        is_invalid = reduce(lambda acc, condition: acc | condition, error_conditions)
        df = df.filter(
            when(is_invalid, _raise_file_error("malformed line in ")).otherwise(True)
        )
    return df.withColumns(cast_cols).drop(
        *{SOURCE_LOCATION, IS_MALFORMED}.difference(extra)
    )


def _raise_file_error(message_prefix: str) -> Column:
    # Report only the file path, because the record may contain personal data.
    return raise_error(concat(lit(message_prefix), col(SOURCE_LOCATION)["file"]))

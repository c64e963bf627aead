"""Schema inference and partition discovery for CSV datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tradeyard.catalog.entries import (
    raw_table_name,
    read_table,
    register_files,
    register_view,
)
from tradeyard.errors import InvalidRequest
from tradeyard.functions.dates import parse_iso_timestamp
from tradeyard.functions.names import column, sanitize_name, quoted, quote_table_name
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.sources.csv_files import (
    CONTENT,
    get_columns_by_header,
    get_partition_keys,
    read_csv,
    read_partitioned_csv,
    build_whole_files_sql,
)
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.parquet_files import create_empty_df

REPORT_SCHEMA = (
    "dataset string, column_name string, data_type string, is_partition boolean, "
    "filled_count bigint, row_count bigint"
)

# Bit flags for the candidate types, in order of preference.
_TYPE_BITS = {"bigint": 0b001, "double": 0b010, "timestamp": 0b100}
_SAMPLE_ROWS = 1000
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_FLOAT_PATTERN = (
    r"(?i)^\s*(?:[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)|nan)\s*\z"
)


class InferredColumn(NamedTuple):
    """A string column's narrowest compatible type and its non-null count."""

    name: str
    data_type: str
    filled_count: int

    def conversion(self) -> str:
        """Return a SQL expression that casts the string column to its inferred type."""
        expr = quoted(self.name)
        if self.data_type == "timestamp":
            expr = f"if(substr({expr}, 17, 1) = ':', {expr}, overlay({expr}, ':00', 17, 0))"
        return f"try_cast({expr} AS {self.data_type})"


def infer_column_types(raw_df: DataFrame) -> list[InferredColumn]:
    """Infer the type of each string column from all of its values, in one full scan.

    Sampling the first rows eliminates most candidate types, so the full scan can skip them.
    """
    all_type_masks = [sum(_TYPE_BITS.values())] * len(raw_df.columns)
    sample_stats = _check_candidate_types(
        raw_df.coalesce(1).limit(_SAMPLE_ROWS), all_type_masks
    )
    column_stats = _check_candidate_types(
        raw_df, [type_mask for type_mask, _ in sample_stats]
    )
    return [
        InferredColumn(
            name, _narrowest_type(type_mask if non_null_count else 0), non_null_count
        )
        for name, (type_mask, non_null_count) in zip(raw_df.columns, column_stats)
    ]


def cast_to_inferred_types(
    raw_df: DataFrame, keep_as_text: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to inferred types, except ``keep_as_text`` (e.g. numeric-looking IDs)."""
    inferred = infer_column_types(raw_df.drop(*keep_as_text))
    return raw_df.withColumns({c.name: F.expr(c.conversion()) for c in inferred})


def discover_csv_datasets(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Register each folder of CSV files with headers under ``root`` and report its columns.

    Each dataset is registered as ``prefix`` plus its folder name, as a typed view over a table in
    ``RAW_DATABASE`` that holds the partitions. Rerunning updates the catalog entries. The result
    has ``REPORT_SCHEMA``, with row counts queried from the new views.
    """
    tasks = [
        partial(
            _discover_dataset,
            spark,
            folder,
            name,
            prefix + sanitize_name(name),
            csv_format,
        )
        for name in filesystem.list_subfolders(spark, root)
        if filesystem.find_any_data_file(spark, folder := filesystem.join(root, name))
    ]
    empty_df = create_empty_df(spark, REPORT_SCHEMA)
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks), empty_df)


def _discover_dataset(
    spark: SparkSession, folder: str, dataset: str, table: str, csv_format: CsvFormat
) -> DataFrame:
    columns_by_header = get_columns_by_header(spark, folder, csv_format)
    column_names, *other_layouts = set(columns_by_header.values())
    if other_layouts:
        raise InvalidRequest(
            f"the files of {dataset} differ in their columns; merge them first"
        )
    partition_keys = get_partition_keys(spark, folder)
    raw_df = (read_partitioned_csv if partition_keys else read_csv)(
        spark, folder, None, csv_format
    )
    columns = infer_column_types(raw_df)

    raw_table = raw_table_name(table)
    lookup_options = {} if partition_keys else {"recursiveFileLookup": "true"}
    if csv_format.multiline:
        # Spark's CSV parser would assume the whole file uses the first line ending it finds.
        schema = StructType(
            [StructField(name, StringType()) for name in (CONTENT, *partition_keys)]
        )
        register_files(
            spark,
            raw_table,
            folder,
            "text",
            schema,
            partition_keys,
            {"wholetext": "true"} | lookup_options,
        )
        source = f"({build_whole_files_sql(raw_table, list(columns_by_header), column_names, partition_keys, csv_format)})"
    else:
        register_files(
            spark,
            raw_table,
            folder,
            "csv",
            raw_df.schema,
            partition_keys,
            csv_format.options() | lookup_options,
        )
        source = quote_table_name(raw_table)
    # Cast in a view, because Spark's typed CSV reader accepts fewer formats than inference does.
    select_list = ", ".join(f"{c.conversion()} AS {quoted(c.name)}" for c in columns)
    register_view(spark, table, f"SELECT {select_list} FROM {source}")

    report_structs = [
        struct(
            lit(dataset).alias("dataset"),
            lit(c.name).alias("column_name"),
            lit(c.data_type).alias("data_type"),
            lit(c.name in partition_keys).alias("is_partition"),
            lit(c.filled_count).cast("bigint").alias("filled_count"),
        )
        for c in columns
    ]
    row_count_df = read_table(spark, table).agg(count("*").alias("row_count"))
    return row_count_df.select(inline(array(*report_structs)), "row_count")


def _check_candidate_types(
    raw_df: DataFrame, candidate_masks: Sequence[int]
) -> Sequence[tuple[int, int]]:
    """Return each column's bitmask of types compatible with all values, and its non-null count."""
    agg_exprs = []
    for name, mask in zip(raw_df.columns, candidate_masks):
        compatible_mask = bit_and(_compatible_type_mask(column(name), mask)).bitwiseAND(
            mask
        )
        agg_exprs.append(
            struct(coalesce(compatible_mask, lit(mask)), count(column(name)))
        )
    return raw_df.agg(*agg_exprs).first()


def _compatible_type_mask(value: Column, candidate_mask: int) -> Column:
    type_checks = {
        "bigint": when(
            value.rlike(_INTEGER_PATTERN), value.try_cast("bigint")
        ).isNotNull(),
        "double": value.rlike(_FLOAT_PATTERN),
        "timestamp": parse_iso_timestamp(value, offset_required=False).isNotNull(),
    }
    compatible_mask = when(value.isNull(), candidate_mask)
    for name, bit in _TYPE_BITS.items():
        if candidate_mask & bit:
            wider_type_bit = _TYPE_BITS["double"] if name == "bigint" else 0
            compatible_mask = compatible_mask.when(
                type_checks[name], bit | wider_type_bit
            )
    return compatible_mask.otherwise(0)


def _narrowest_type(type_mask: int) -> str:
    return next((name for name, bit in _TYPE_BITS.items() if type_mask & bit), "string")

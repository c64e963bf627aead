"""Schema inference for nested JSON datasets.

Two layouts are supported: JSON Lines exports, and files that each contain an array of records.
Both are registered as a typed view over a raw text table, so that catalog queries skip the same
malformed input and read the same values as schema inference did.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    first,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tradeyard.catalog.entries import (
    raw_table_name,
    read_table,
    register_files,
    register_view,
)
from tradeyard.errors import InvalidRequest
from tradeyard.functions.json_values import json_records_sql
from tradeyard.functions.names import sanitize_name, quote_table_name, sql_text
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import (
    run_concurrently,
    session_settings,
    register_pickle_by_value,
)
from tradeyard.runtime.workspace import materialize, new_work_folder, stored
from tradeyard.sinks.files import write_parquet
from tradeyard.sources.parquet_files import create_empty_df

REPORT_SCHEMA = "dataset string, path string, data_type string, filled_count bigint, row_count bigint"
# Datasets with more attribute paths than this are assumed to use dynamic keys and are rejected.
MAX_PATHS = 100_000

# Bit flags for the JSON value types; null sets no bit.
_TYPE_BITS = {
    "bigint": 1,
    "double": 2,
    "boolean": 4,
    "array": 8,
    "struct": 16,
    "string": 32,
}
_PYTHON_TYPE_NAMES = {
    float: "double",
    bool: "boolean",
    list: "array",
    dict: "struct",
    str: "string",
}
_COLUMN_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
}
_ATTRIBUTES_SCHEMA = "names array<string>, kinds bigint, filled_count bigint"
# Spark's default open cost of 4 MB per file would launch a task for every 32 small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}

register_pickle_by_value(__name__)


def discover_item_schema(
    spark: SparkSession, export: str, prefix: str = ""
) -> DataFrame:
    """Register a JSON Lines export as ``prefix`` plus its folder name and list its attribute paths.

    Returns ``path, data_type, filled_count``. Nested names are joined with dots, and arrays are not
    traversed. If names differ only in case, all but the first get a numeric suffix in the catalog.
    """
    table = prefix + sanitize_name(export.rstrip("/").rpartition("/")[2])
    return _aggregate_by_path(
        _discover_dataset(spark, export, table, whole_files=False)
    )


def discover_json_datasets(
    spark: SparkSession, root: str, prefix: str = "", malformed: str | None = None
) -> DataFrame:
    """Register each folder under ``root`` whose files contain an array of records or one record.

    Names and paths follow ``discover_item_schema``, and the result has ``REPORT_SCHEMA``. Files
    with invalid JSON are listed in ``<malformed>/<dataset>``. Rerunning updates both the catalog
    entries and these lists.
    """
    malformed = malformed or new_work_folder(spark, "malformed")
    filesystem.require_disjoint_paths(spark, root, malformed)

    def discover_and_report(dataset: str, folder: str) -> DataFrame:
        table = prefix + sanitize_name(dataset)
        malformed_path = filesystem.join(malformed, dataset)
        attributes_df = _discover_dataset(
            spark, folder, table, whole_files=True, malformed=malformed_path
        )
        num_records = (
            attributes_df.filter(size("names") == 0)
            .agg(F.sum("filled_count"))
            .first()[0]
        )
        row_count = lit(num_records).cast("bigint").alias("row_count")
        return _aggregate_by_path(attributes_df).select(
            lit(dataset).alias("dataset"), "*", row_count
        )

    tasks = [
        partial(discover_and_report, name, folder)
        for name in filesystem.list_subfolders(spark, root)
        if filesystem.find_any_data_file(spark, folder := filesystem.join(root, name))
    ]
    empty_df = create_empty_df(spark, REPORT_SCHEMA)
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks), empty_df)


def _group_by_shape(documents_df: DataFrame) -> DataFrame:
    """Return an ``example`` record and a record count (``items``) for each shape in ``body``.

    Records have the same shape if their field names and value types match. The same pass emits a
    row for each malformed document, with its ``file_name`` and no example.
    """
    # Wrapping the array in a generator evaluates it once, however often it is referenced.
    records_col = explode(array(expr(json_records_sql("body")))).alias("records")
    records_df = documents_df.select("file_name", records_col).select(
        when(col("records").isNull(), col("file_name")).alias("file_name"),
        explode_outer("records").alias("record"),
    )
    # try_parse_json may reject a record with duplicate keys; such a record forms its own group.
    shape = coalesce(schema_of_variant(try_parse_json("record")), "record")
    return (
        records_df.groupBy("file_name", shape)
        .agg(first("record").alias("example"), F.count("*").alias("items"))
        .select("file_name", "example", "items")
    )


def _collect_attribute_stats(shapes_df: DataFrame) -> DataFrame:
    """Return ``names, kinds, filled_count`` per attribute; empty ``names`` is the root record."""
    return (
        shapes_df.select("example", "items")
        .dropna()
        .mapInArrow(_extract_attribute_batches, _ATTRIBUTES_SCHEMA)
        .groupBy("names")
        .agg(
            bit_or("kinds").alias("kinds"), F.sum("filled_count").alias("filled_count")
        )
    )


def _discover_dataset(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    whole_files: bool,
    malformed: str | None = None,
) -> DataFrame:
    """Register a dataset and return its attributes, listing and reading its files only once."""
    raw_table = raw_table_name(table)
    split_options = {"wholetext": "true"} if whole_files else {"lineSep": "\n"}
    options = split_options | {"recursiveFileLookup": "true"}
    register_files(
        spark,
        raw_table,
        folder,
        "text",
        StructType.fromDDL("body string"),
        options=options,
    )
    predicate = "true" if whole_files else f"body RLIKE {sql_text(r'^\s*\{')}"
    explode_sql = f"SELECT explode({json_records_sql('body')}) AS record FROM {quote_table_name(raw_table)}"
    records_sql = (
        f"SELECT record FROM ({explode_sql} WHERE {predicate}) WHERE record IS NOT NULL"
    )

    documents_df = read_table(spark, raw_table).selectExpr(
        "_metadata.file_path AS file_name", "body"
    )
    with (
        session_settings(spark, _SMALL_FILES_CONF),
        stored(_group_by_shape(documents_df.filter(predicate)), "shapes") as shapes_df,
    ):
        if malformed:
            write_parquet(
                shapes_df.select("file_name").dropna(), malformed, mode="overwrite"
            )
        attributes_df = materialize(_collect_attribute_stats(shapes_df), "attributes")
    path_types = attributes_df.select("names", _resolve_data_type(col("kinds"))).take(
        MAX_PATHS + 2
    )
    if len(path_types) > MAX_PATHS + 1:
        raise InvalidRequest(f"{folder} has more than {MAX_PATHS} attribute paths")
    if len(path_types) > 1:
        source_schema, view_schema = (
            _build_record_schema(path_types, name_mapper)
            for name_mapper in (list, _disambiguate_names)
        )
        cast_expr = f"CAST(from_json(record, {sql_text(source_schema.json())}) AS struct<{view_schema.toDDL()}>)"
        records_sql = f"SELECT inline(array({cast_expr})) FROM ({records_sql})"
    register_view(spark, table, records_sql)
    return attributes_df


def _aggregate_by_path(attributes_df: DataFrame) -> DataFrame:
    by_path = attributes_df.filter(size("names") > 0).groupBy(
        array_join("names", ".").alias("path")
    )
    return by_path.agg(
        _resolve_data_type(bit_or("kinds")).alias("data_type"),
        F.sum("filled_count").alias("filled_count"),
    )


def _extract_attribute_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"names": pa.list_(pa.string()), "kinds": "int64", "filled_count": "int64"}
    )
    for batch in batches:
        rows = []
        for example, num_records in zip(
            batch["example"].to_pylist(), batch["items"].to_pylist()
        ):
            # A literal "a.b" key and a field b nested in a share one path; count each record once.
            counted_paths = set()
            rows.append(
                {
                    "names": [],
                    "kinds": _TYPE_BITS["struct"],
                    "filled_count": num_records,
                }
            )
            for names, type_bit in _walk_attributes(json.loads(example)):
                path = ".".join(names)
                non_null_count = (
                    num_records if type_bit and path not in counted_paths else 0
                )
                rows.append(
                    {"names": names, "kinds": type_bit, "filled_count": non_null_count}
                )
                if type_bit:
                    counted_paths.add(path)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _walk_attributes(record: dict) -> Iterator[tuple[list[str], int]]:
    stack = [([], record)]
    while stack:
        parent_path, attributes = stack.pop()
        for name, value in attributes.items():
            if type(value) is int:
                type_name = "bigint" if -(2**63) <= value < 2**63 else "double"
            else:
                type_name = _PYTHON_TYPE_NAMES.get(type(value))
            yield [*parent_path, name], _TYPE_BITS.get(type_name, 0)
            if type_name == "struct":
                stack.append(([*parent_path, name], value))


def _resolve_data_type(type_mask: Column) -> Column:
    """Return the type shared by all values, "double" for mixed numeric types, or else "string"."""
    data_type = when(type_mask == _TYPE_BITS["bigint"] | _TYPE_BITS["double"], "double")
    for name, bit in _TYPE_BITS.items():
        data_type = data_type.when(type_mask == bit, name)
    return data_type.otherwise("string")


def _build_record_schema(
    path_types: Sequence[Row], name_mapper: Callable[[Collection[str]], list[str]]
) -> StructType:
    children = defaultdict(dict)
    for names, data_type in sorted(path_types):
        if names:
            children[tuple(names[:-1])][names[-1]] = data_type

    def build_type(path: tuple[str, ...], data_type: str) -> DataType:
        if data_type != "struct" or not children[path]:
            return _COLUMN_TYPES.get(data_type, StringType())
        field_types = [
            build_type((*path, name), child_type)
            for name, child_type in children[path].items()
        ]
        return StructType(
            list(map(StructField, name_mapper(children[path]), field_types))
        )

    return build_type((), "struct")


def _disambiguate_names(names: Collection[str]) -> list[str]:
    """Add a numeric suffix to names that are empty or differ from an earlier one only in case."""
    reserved = {name.lower() for name in names}
    assigned = {""}
    result = []
    for name in names:
        if name.lower() in assigned:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved
            )
        reserved.add(name.lower())
        assigned.add(name.lower())
        result.append(name)
    return result

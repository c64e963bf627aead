"""Select, rename and cast columns using a declarative mapping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error, when
from pyspark.sql.types import DataType, StructType

from tradeyard.errors import InvalidRequest
from tradeyard.functions.casts import AMOUNT_TYPE, lenient_cast
from tradeyard.functions.names import column

MappingEntries = Iterable[Sequence[str]]


class _FieldMapping(NamedTuple):
    source: str
    declared_type: str | None
    target: str
    target_type: str


def apply_mapping(
    df: DataFrame, mapping: MappingEntries, *, strict: bool = False
) -> DataFrame:
    """Return one column per mapping entry, in mapping order. Unmapped columns are dropped.

    An entry is ``(source, target, type)`` or ``(source, source type, target, type)``. A source is
    resolved as a column name first, then as a dotted path to a nested field. A bare ``decimal``
    means ``decimal(18,2)``.

    By default, values that cannot be cast become null and declared source types are not validated.
    With ``strict``, a source type mismatch raises an error and a failed cast fails the job.
    """
    fields = [_parse_entry(entry) for entry in mapping]
    if not fields:
        raise InvalidRequest("the mapping is empty")
    target_counts = Counter(field.target.lower() for field in fields)
    if duplicate_targets := sorted(
        name for name, count in target_counts.items() if count > 1
    ):
        raise InvalidRequest(f"the mapping repeats the targets {duplicate_targets}")
    schema = df.schema
    return df.select(
        *[_cast_field(schema, field, strict).alias(field.target) for field in fields]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column to the same-named field's type in ``schema``, failing on invalid values."""
    fields_by_name = {field.name.lower(): field for field in schema}
    if extra_cols := [
        name for name in df.columns if name.lower() not in fields_by_name
    ]:
        raise InvalidRequest(f"the target has no columns {extra_cols}")
    target_fields = {name: fields_by_name[name.lower()] for name in df.columns}
    mapping = [
        (name, target.name, target.dataType.simpleString())
        for name, target in target_fields.items()
    ]
    return apply_mapping(df, mapping, strict=True)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns by name to match ``schema``, filling missing columns with null."""
    cast_df = cast_to_schema(df, schema)
    existing_cols = set(cast_df.columns)
    missing_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return cast_df.withColumns(missing_cols).select(*map(column, schema.names))


def _parse_entry(entry: Sequence[str]) -> _FieldMapping:
    match entry:
        case [source, target, target_type]:
            return _FieldMapping(source, None, target, target_type)
        case [source, declared_type, target, target_type]:
            return _FieldMapping(source, declared_type, target, target_type)
    raise InvalidRequest(f"a mapping entry has three or four parts, unlike {entry!r}")


def _parse_type(type_name: str) -> DataType:
    if type_name.strip().lower() == "decimal":
        return AMOUNT_TYPE
    try:
        return DataType.fromDDL(type_name)
    except PySparkException as error:
        raise InvalidRequest(f"unknown type {type_name!r}") from error


def _resolve_source_column(schema: StructType, source: str) -> tuple[Column, DataType]:
    path = [source] if source in schema.names else source.split(".")
    value, data_type = None, schema
    for name in path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise InvalidRequest(f"the input has no field {source!r}")
        value = column(name) if value is None else value.getField(name)
        data_type = data_type[name].dataType
    return value, data_type


def _cast_field(schema: StructType, field: _FieldMapping, strict: bool) -> Column:
    value, actual_type = _resolve_source_column(schema, field.source)
    cast_value = lenient_cast(value, actual_type, _parse_type(field.target_type))
    if not strict:
        return cast_value
    if field.declared_type and _parse_type(field.declared_type) != actual_type:
        raise InvalidRequest(
            f"{field.source} is {actual_type.simpleString()}, not {field.declared_type}"
        )
    # Omit the value from the error message, since it may be PII and would end up in logs.
    cast_error = raise_error(
        f"{field.source} holds a value that is no {field.target_type}"
    )
    return when(value.isNotNull(), coalesce(cast_value, cast_error))

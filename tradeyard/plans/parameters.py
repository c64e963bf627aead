"""Convert raw command-line or plan-file values to the types declared in a job's signature.

================================  ==============================================================
Parameter type                    Raw value
================================  ==============================================================
``DataFrame``                     the path of a Parquet dataset
``Database``                      the path of a JSON file with its fields, which keeps passwords
                                  out of process lists and plan files
``CsvFormat``, ``Inbox``          a JSON object with its fields
a list of ``Delivery`` etc.       a JSON array of such objects
``ItemStore``, ``Transform``  the ``package.module:name`` of a user-defined object
================================  ==============================================================
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tradeyard.errors import InvalidRequest
from tradeyard.plans.transforms import Transform
from tradeyard.runtime import filesystem
from tradeyard.sinks.key_value import ItemStore
from tradeyard.sources.database import Database


def parse_parameters(
    job: Callable[..., Any], raw_args: Mapping[str, str]
) -> dict[str, Any]:
    """Parse command-line arguments: names and paths stay strings, and the rest is read as JSON."""
    types = _get_parameter_types(job)
    values = {}
    for name, raw_value in raw_args.items():
        is_string = types.get(name, str) in (
            str,
            DataFrame,
            Database,
            ItemStore,
            Transform,
        )
        try:
            values[name] = raw_value if is_string else json.loads(raw_value)
        except json.JSONDecodeError as error:
            raise InvalidRequest(f"{name} takes a JSON value: {error}") from None
    return values


def resolve_parameters(
    spark: SparkSession, job: Callable[..., Any], values: Mapping[str, Any]
) -> dict[str, Any]:
    """Resolve raw values to objects of the job's parameter types."""
    types = _get_parameter_types(job)
    return {
        name: _resolve_value(spark, types.get(name), value)
        for name, value in values.items()
    }


def _resolve_value(spark: SparkSession, param_type: Any, value: Any) -> Any:
    if value is None:
        return None
    if param_type is DataFrame:
        return spark.read.parquet(value)
    if param_type in (ItemStore, Transform):
        return pkgutil.resolve_name(value)
    if get_origin(param_type) is Sequence and is_dataclass(get_args(param_type)[0]):
        return [_resolve_value(spark, get_args(param_type)[0], item) for item in value]
    if not is_dataclass(param_type):
        return value
    fields = (
        json.loads(filesystem.read_text(spark, value))
        if param_type is Database
        else value
    )
    try:
        return param_type(**fields)
    except TypeError as error:
        raise InvalidRequest(
            f"these are not the fields of {param_type.__name__}: {error}"
        ) from None


def _get_parameter_types(job: Callable[..., Any]) -> dict[str, Any]:
    """Return each parameter's type, unwrapping ``T | None`` to ``T``."""
    return {
        name: (
            next(t for t in get_args(hint) if t is not NoneType)
            if isinstance(hint, UnionType)
            else hint
        )
        for name, hint in get_type_hints(job).items()
    }

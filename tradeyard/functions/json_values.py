"""Strict JSON parsing that preserves number literals exactly.

Spark's parsers normalize numbers: 12.50 becomes 12.5, and long numbers lose precision. To avoid
this, number literals are first converted to strings with a marker prefix, which the parser leaves
unchanged. Keys are matched exactly, and the last value is used if an object has duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

from tradeyard.functions.names import sql_text
from tradeyard.schemas import build_string_schema

# Arbitrary prefix that no real value starts with.
_NUMBER_MARKER = "qz7v1xk9wj3n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 is everything since the previous number, including strings; group 2 is the next number.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_LEADING_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'


def mark_json_numbers(json_col: Column) -> Column:
    """Mark numbers for ``value_text`` and ``number_text``; malformed JSON stays malformed."""
    return regexp_replace(json_col, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def value_text(value: Column) -> Column:
    """Return a field of a marked document: decoded if it is a string, otherwise as JSON text."""
    unmarked = regexp_replace(
        value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def number_text(value: Column) -> Column:
    """Return the original literal of a marked document's field, or null if not a JSON number."""
    return when(
        value.startswith(_NUMBER_MARKER), substr(value, lit(len(_NUMBER_MARKER) + 1))
    )


def parse_json_object(json_col: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of strings; null unless the input is one valid object."""
    # Spark's parser ignores anything after the first value. Wrap the input in an array and append
    # a sentinel, which is the second element only if nothing but whitespace follows that value.
    wrapped = concat(lit("["), json_col, lit(f',{{"{_NUMBER_MARKER}":""}}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{build_string_schema([*field_names, _NUMBER_MARKER])}>>",
        _STRICT_JSON_OPTIONS,
    )
    return transform(
        array(parsed),
        lambda pair: when(get(pair, 1)[_NUMBER_MARKER].isNotNull(), get(pair, 0)),
    )[0]


def json_records_sql(json_expr: str) -> str:
    """Build SQL for a document's records: its top-level array elements, or its single value.

    The result is an array with objects as JSON strings and other values as null. The array itself
    is null unless ``json_expr`` is exactly one valid JSON value. This returns SQL so that it can be
    used in catalog views.
    """
    is_array = f"{json_expr} RLIKE {sql_text(r'^\s*\[')}"
    options = ", ".join(
        sql_text(part) for option in _STRICT_JSON_OPTIONS.items() for part in option
    )

    def build_parse_sql(document: str) -> str:
        as_array = f"if({is_array}, {document}, '[' || {document} || ']')"
        with_sentinel = f"""'[' || {as_array} || ',["{_NUMBER_MARKER}"]]'"""
        return f"from_json({with_sentinel}, 'array<array<string>>', map({options}))"

    # A decoded string that starts with "{" looks like an object. To distinguish them, also parse a
    # copy with the leading brace stripped from such strings.
    brace_pattern = sql_text(_LEADING_BRACE_PATTERN)
    parsed_stripped = build_parse_sql(
        f"""regexp_replace({json_expr}, {brace_pattern}, '"')"""
    )
    type_probes = (
        f"get(if({json_expr} RLIKE {brace_pattern}, {parsed_stripped}, two), 0)"
    )
    objects = f"zip_with(two[0], {type_probes}, (one, kind) -> if(kind LIKE '{{%', one, NULL))"
    is_valid = (
        f"get(two, 1) = array('{_NUMBER_MARKER}') AND ({is_array} OR size(two[0]) = 1)"
    )
    return f"transform(array({build_parse_sql(json_expr)}), two -> if({is_valid}, {objects}, NULL))[0]"

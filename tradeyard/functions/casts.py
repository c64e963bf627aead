"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
)

AMOUNT_TYPE = DecimalType(18, 2)
AMOUNT_TOTAL_TYPE = DecimalType(28, 2)

# Validating the format first rejects non-ASCII digits and extreme exponents, and avoids the
# exception that Spark would otherwise throw and catch for every invalid value.
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?0*\d{1,4})?\s*\z"
# Spark treats 0E99 as an overflow.
_ZERO_WITH_EXPONENT_PATTERN = r"^[^1-9]*[eE]"


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it is invalid or out of range.

    Strings may have a sign and surrounding whitespace. Casts to decimal round half away from zero,
    while casts from a numeric type (not a string) to an integer truncate toward zero.
    """
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return when(value.rlike(_INTEGER_PATTERN), converted)
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        zero_fallback = when(
            value.rlike(_ZERO_WITH_EXPONENT_PATTERN), lit(0).cast(target_type)
        )
        return when(value.rlike(_DECIMAL_PATTERN), coalesce(converted, zero_fallback))
    return converted


def to_amount(col_name: str) -> Column:
    """Cast a string column to a monetary amount."""
    return lenient_cast(col(col_name), StringType(), AMOUNT_TYPE)


def to_int(col_name: str) -> Column:
    """Cast a string column to a 32-bit integer."""
    return lenient_cast(col(col_name), StringType(), IntegerType())


def to_long(col_name: str) -> Column:
    """Cast a string column to a 64-bit integer."""
    return lenient_cast(col(col_name), StringType(), LongType())

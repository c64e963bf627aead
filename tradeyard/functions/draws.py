"""Deterministic random values derived from a seed, a field name and a row number.

Spark's ``rand`` also depends on partitioning. These values are hash-based, so the same seed
produces the same rows on any cluster and after any retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_PRECISION_BITS = 53


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a non-negative number with zeros to ``width`` digits, without truncating."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


@dataclass(frozen=True, eq=False)
class RowRandom:
    """Random value generator keyed by ``row_no``; values for different fields are independent."""

    seed: int
    row_no: Column

    def uniform(self, field: str) -> Column:
        """Return a uniformly distributed number in [0, 1)."""
        hash_value = xxhash64(lit(f"{self.seed}:{field}"), self.row_no)
        high_bits = shiftrightunsigned(hash_value, 64 - _DOUBLE_PRECISION_BITS)
        return high_bits / float(2**_DOUBLE_PRECISION_BITS)

    def whole_number(self, field: str, max_value: int) -> Column:
        """Return a random integer in [0, ``max_value``]; the endpoints have half the weight."""
        return floor(self.uniform(field) * max_value + 0.5)

    def pick(self, field: str, choices: Sequence[str]) -> Column:
        """Return a random element of ``choices``; the first and last have half the weight."""
        index = self.whole_number(field, len(choices) - 1).cast("int")
        return get(array(*map(lit, choices)), index)

    def uuid(self, field: str) -> Column:
        """Return a lowercase UUID in version 4 format, with 120 random bits."""
        hex_digest = md5(
            concat(lit(f"{self.seed}:{field}:"), self.row_no.cast("string"))
        )
        return regexp_replace(
            hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )

"""Helpers to avoid repeated evaluation of an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression.

    Filters on a generator's output cannot be pushed below it, so the expression is wrapped in a
    single-element ``explode``.
    """
    return explode(array(expr))

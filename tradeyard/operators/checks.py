"""Data quality checks for missing, duplicate and invalid rows in a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, when

from tradeyard.errors import DataQualityError
from tradeyard.functions.names import column


class RowCountObserver:
    """Counts rows as part of another action to avoid a separate scan.

    Run exactly one action on ``rows``, then read ``count`` or call ``require``.
    """

    def __init__(self, df: DataFrame) -> None:
        self._source = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count(lit(1)).alias("rows"))

    @property
    def count(self) -> int:
        """The observed row count. Exact unless a shuffle follows, as its tasks may be retried."""
        return self._observation.get.get("rows", 0)

    def require(self, expected: int, description: str) -> None:
        """Raise unless the row count is ``expected``, confirming any mismatch with a recount."""
        if self.count != expected:
            require_equal_counts(self._source.count(), expected, description)


def require_equal_counts(left: int, right: int, description: str) -> None:
    """Raise if the counts differ. ``description`` names them, e.g. "rows read and rows written"."""
    if left != right:
        raise DataQualityError(f"{description} differ: {left} and {right}")


def require_no_rows(violations_df: DataFrame, description: str) -> None:
    """Raise if ``violations_df`` is not empty. The error includes the count, never row values."""
    if count := violations_df.count():
        raise DataQualityError(f"{description}: {count} found")


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if ``key`` contains duplicate values."""
    key_counts = df.groupBy(column(key).alias("key")).count()
    require_no_rows(key_counts.filter(col("count") > 1), f"repeated values of {key}")


def get_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row fails, in order. A null result counts as a failure."""
    failures = [
        when(condition, None).otherwise(name) for name, condition in rules.items()
    ]
    return array_compact(array(*failures))

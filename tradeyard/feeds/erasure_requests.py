"""Erasure requests for a person's accounts or for a trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# A request's key_name is also the name of the column to match in the target data.
ACCOUNT_KEY = "cpr"
TRADE_KEY = "guid"


def get_erasure_keys(requests_df: DataFrame, key_name: str) -> DataFrame:
    """Return the ``key_value`` column of the requests that match ``key_name`` exactly."""
    return requests_df.filter(col("key_name") == key_name).select("key_value")

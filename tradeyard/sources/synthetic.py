"""Synthetic trades and accounts for load tests. A seed produces the same rows on any cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from tradeyard.errors import InvalidRequest
from tradeyard.functions.draws import RowRandom, zero_pad

# Order affects sampling: the first and last currencies are half as likely as the others.
CURRENCIES = ("EUR", "DKK", "GBP", "USD")

# Inclusive (min, max) range of each random numeric field.
VALUE_RANGES = {
    "amount": (0, 1_000_000),
    "trader_id": (0, 100),
    "cpty_id": (0, 800),
    "balance": (0, 1_000_000),
    "bank_account_id": (0, 10_000),
    "day": (0, 30),
    "month": (0, 12),
    "year": (10, 90),
    "serial": (0, 9999),
}

_ROWS_PER_TASK = 2_000_000


def synthetic_trades(
    spark: SparkSession, rows: int, seed: int = 0, *, with_guid: bool = True
) -> DataFrame:
    """Generate 2021 spot trades. Days and months start at 00, so about 6% of dates are invalid."""
    rng = RowRandom(seed, col("id"))
    trades = _generate_row_ids(spark, rows).select(
        rng.uuid("guid").alias("guid"),
        lit("FXSPOT").alias("trade_type"),
        _number(rng, "amount").alias("amount"),
        rng.pick("ccy", CURRENCIES).alias("ccy"),
        concat(_generate_hyphenated_id(rng, day=2, month=2), lit("-2021")).alias(
            "trade_date"
        ),
        _number(rng, "trader_id").cast("int").alias("trader_id"),
        _number(rng, "cpty_id").cast("int").alias("cpty_id"),
    )
    return trades if with_guid else trades.drop("guid")


def synthetic_accounts(spark: SparkSession, rows: int, seed: int = 0) -> DataFrame:
    """Generate bank accounts with a personal ID (``cpr``) in DD-MM-YY-NNNN format.

    Neither ``bank_account_id`` nor ``cpr`` is unique.
    """
    rng = RowRandom(seed, col("id"))
    return _generate_row_ids(spark, rows).select(
        _number(rng, "balance").alias("balance"),
        rng.pick("ccy", CURRENCIES).alias("ccy"),
        _number(rng, "bank_account_id").alias("bank_account_id"),
        _generate_hyphenated_id(rng, day=2, month=2, year=2, serial=4).alias("cpr"),
    )


def _generate_row_ids(spark: SparkSession, rows: int) -> DataFrame:
    if rows < 0:
        raise InvalidRequest("the number of rows cannot be negative")
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)
    return spark.range(rows, numPartitions=num_partitions)


def _number(rng: RowRandom, field: str) -> Column:
    min_value, max_value = VALUE_RANGES[field]
    return rng.whole_number(field, max_value - min_value) + min_value


def _generate_hyphenated_id(rng: RowRandom, **digits: int) -> Column:
    """Generate a random number per field, zero-pad it to the given width and join with hyphens."""
    return concat_ws(
        "-", *[zero_pad(_number(rng, name), digits[name]) for name in digits]
    )

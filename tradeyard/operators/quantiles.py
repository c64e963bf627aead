"""Exact and approximate percentiles per group, without loading a whole group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, struct, when

from tradeyard.functions.casts import AMOUNT_TYPE
from tradeyard.functions.names import column
from tradeyard.functions.sketches import approx_quantiles, coalesce_for_sketches
from tradeyard.operators.joins import skew_aware_join
from tradeyard.operators.ordered import running_sum, with_running_aggregates
from tradeyard.runtime.workspace import materialize


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return ``value_count``, ``value_sum`` and one column per ``percents`` entry for each group.

    Uses the nearest-rank method: the p-th percentile of n non-null values is the value at position
    ceil(p * n / 100) in ascending order, without interpolation. Rows are first aggregated into
    counts per distinct value, followed by a distributed cumulative sum in value order.
    """
    pairs = df.select(
        struct(*map(column, group_cols)).alias("group"),
        column(value_col).alias("value"),
    )
    counts = materialize(
        pairs.filter(col("value").isNotNull())
        .groupBy("group", "value")
        .agg(count("*").alias("times"), F.sum("value").alias("subtotal")),
        "value_counts",
    )
    totals = counts.groupBy("group").agg(
        F.sum("times").alias("value_count"), F.sum("subtotal").alias("value_sum")
    )
    cumulative_counts = with_running_aggregates(
        counts, ["group", "value"], {"reached": running_sum(col("times"), ["group"])}
    )
    ranked = skew_aware_join(
        cumulative_counts, totals, "group", "inner", keys_like=counts
    )
    percentiles = [
        F.min(when(col("reached") * 100 >= col("value_count") * percent, col("value")))
        for percent in percents.values()
    ]
    return (
        ranked.select("group.*", "value", "reached", "value_count", "value_sum")
        .groupBy(*map(column, group_cols), "value_count", "value_sum")
        .agg(*[expr.alias(name) for name, expr in zip(percents, percentiles)])
    )


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``value_count``, ``percent`` and ``value`` per group and percentile, in one scan.

    Each estimate is a non-null amount that occurs in the group, to the cent.
    """
    cents = (column(amount_col) * 100).cast("bigint")
    quantiles = (
        coalesce_for_sketches(df.filter(column(amount_col).isNotNull()))
        .groupBy(*map(column, group_cols))
        .agg(
            count("*").alias("value_count"),
            approx_quantiles(cents, [percent / 100 for percent in percents]).alias(
                "cents"
            ),
        )
        .withColumn("percent", lit(list(percents)))
    )
    exploded = quantiles.select(
        *map(column, group_cols), "value_count", inline(arrays_zip("percent", "cents"))
    )
    value = (col("cents").cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
    return exploded.withColumn("value", value).drop("cents")

"""Grouped and global aggregations. All use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    kurtosis,
    posexplode,
    row_number,
    skewness,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    sum_distinct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, require_columns


def _exact_mean(values: Column) -> Column:
    """Compute the mean from the exact sum, since Spark's ``avg`` limits the scale of decimals."""
    return try_divide(F.sum(values).cast("double"), count(values))


# Aggregates that collect an entire group into one task, such as collect_list, are excluded.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "approx_count_distinct": approx_count_distinct,
    "avg": _exact_mean,
    "count": count,
    "count_distinct": count_distinct,
    "kurtosis": kurtosis,
    "max": F.max,
    "mean": _exact_mean,
    "min": F.min,
    "skewness": skewness,
    "stddev": stddev_samp,
    "stddev_pop": stddev_pop,
    "stddev_samp": stddev_samp,
    "sum": F.sum,
    "sum_distinct": sum_distinct,
    "var_pop": var_pop,
    "var_samp": var_samp,
    "variance": var_samp,
}


def aggregate(
    df: DataFrame, group_cols: Sequence[str], aggregates: Sequence[Sequence[str]]
) -> DataFrame:
    """Group by ``group_cols`` and apply each ``(column, aggregate)`` pair.

    Output columns are named ``<aggregate>_<column>``. Returns exactly one row if ``group_cols``
    is empty.
    """
    if not aggregates:
        raise InvalidRequest("no aggregates were given")
    require_columns(df, [*group_cols, *(name for name, _ in aggregates)])
    if unknown := [
        function for _, function in aggregates if function not in AGGREGATES
    ]:
        raise InvalidRequest(
            f"unknown aggregates {unknown}; choose from {sorted(AGGREGATES)}"
        )
    agg_exprs = {
        f"{function}_{name}": AGGREGATES[function](column(name))
        for name, function in aggregates
    }
    grouped = df.groupBy(*map(column, group_cols))
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so each task shuffles at most
    ``n`` rows per group regardless of group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row with the highest ``version_cols`` values."""
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *other_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def collect_distinct_lists(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    values: Mapping[str, Column],
    count_col: str = "row_count",
) -> DataFrame:
    """Count each group's rows and collect its distinct non-null ``values`` in first-seen order.

    Values are deduplicated across all tasks before being collected, so the data collected for a
    group is no larger than its result. All ``values`` must have the same data type.
    """
    exploded_df = df.select(
        *group_cols,
        order_by,
        posexplode(array(*values.values())).alias("list_no", "value"),
    )
    list_no, value = col("list_no"), col("value")
    # Retain nulls in the first list for now, so its counts sum to the group's row count.
    distinct_df = (
        exploded_df.filter(value.isNotNull() | (list_no == 0))
        .groupBy(*group_cols, list_no, value)
        .agg(F.min(order_by).alias("first"), count("*").alias("times"))
    )

    def collect_values(index: int) -> Column:
        element = when((list_no == index) & value.isNotNull(), struct("first", value))
        return sort_array(collect_list(element))["value"]

    return distinct_df.groupBy(*group_cols).agg(
        F.sum(when(list_no == 0, col("times"))).alias(count_col),
        *[collect_values(index).alias(name) for index, name in enumerate(values)],
    )

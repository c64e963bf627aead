"""Log-linear regression of a positive target on a group and a few numeric features.

The model is ``log(target) = intercept + effect(group) + dot(slopes, features)``. It is fitted from
per-group means and covariances, computed in one scan. Group effects are kept in a DataFrame, so
the model scales to any number of groups, which one-hot encoding would not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
)

from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.workspace import materialize

# Shrinks each group's effect toward zero, as if the group had this many extra zero-effect rows.
_PRIOR_ROWS = 0.25
# Features are clamped to their training range, extended at each end by this multiple of its width.
_EXTRAPOLATION_MARGIN = 1.0
# Bounds log-scale predictions so that exp() returns a finite, positive double.
_MAX_LOG_VALUE = 700.0


@dataclass(frozen=True, eq=False)
class LogLinearModel:
    """A fitted log-linear model. ``intercept`` is ``None`` if the training data was empty."""

    group: Column
    features: Sequence[Column]
    ranges: Sequence[tuple[float, float]]
    slopes: Sequence[float]
    intercept: float | None
    effects: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a finite, positive prediction column; null or unseen groups get a zero effect."""
        if self.intercept is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        log_prediction = coalesce("_effect", lit(0.0)) + self.intercept
        for feature, slope, (low, high) in zip(self.features, self.slopes, self.ranges):
            margin = (high - low) * _EXTRAPOLATION_MARGIN
            log_prediction += _clamp(feature, low - margin, high + margin) * slope
        joined = skew_aware_join(
            df.withColumn("_group", self.group), self.effects, "_group"
        )
        prediction = exp(_clamp(log_prediction, -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
        return joined.withColumn(output_col, prediction).drop("_group", "_effect")


def fit_log_linear(
    train_df: DataFrame, group: Column, features: Sequence[Column], target: Column
) -> LogLinearModel:
    """Fit the model by least squares. Features must be finite and targets positive."""
    features = [feature.cast("double") for feature in features]
    variables = [*features, log(target.cast("double"))]
    indices = range(len(variables))
    pairs = list(combinations_with_replacement(indices, 2))
    group_stats = materialize(
        train_df.groupBy(group.alias("_group")).agg(
            count("*").alias("rows"),
            array(*map(avg, variables)).alias("mean"),
            array(*map(F.min, variables)).alias("low"),
            array(*map(F.max, variables)).alias("high"),
            array(*[covar_pop(variables[i], variables[j]) for i, j in pairs]).alias(
                "moment"
            ),
        ),
        "group_moments",
    )

    def weighted_sums(name: str, length: int) -> Column:
        return array(*[F.sum(col(name)[i] * col("rows")) for i in range(length)])

    row_count, sums, moments, mins, maxs = group_stats.agg(
        F.sum("rows"),
        weighted_sums("mean", len(variables)),
        weighted_sums("moment", len(pairs)),
        array(*[F.min(col("low")[i]) for i in indices]),
        array(*[F.max(col("high")[i]) for i in indices]),
    ).first()
    if not row_count:
        return LogLinearModel(group, features, (), (), None, group_stats)

    scatter = np.zeros((len(variables), len(variables)))
    for (i, j), moment in zip(pairs, moments):
        scatter[i, j] = scatter[j, i] = moment
    slopes = np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1], rcond=1e-10)[
        0
    ].tolist()
    intercept = float(sums[-1] - np.dot(slopes, sums[:-1])) / row_count

    means = col("mean")
    residual = (
        means[len(features)]
        - intercept
        - sum(means[i] * b for i, b in enumerate(slopes))
    )
    effect = residual * col("rows") / (col("rows") + _PRIOR_ROWS)
    effects = group_stats.select("_group", effect.alias("_effect"))
    return LogLinearModel(
        group, features, list(zip(mins, maxs))[:-1], slopes, intercept, effects
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))

"""Job duration forecasting, for early warning of jobs that will exceed their time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from tradeyard.functions.dates import SECONDS_PER_DAY
from tradeyard.operators.regression import fit_log_linear
from tradeyard.sources.tables import load_table


def forecast_job_durations(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-10-01T00:00:00Z"
) -> DataFrame:
    """Train on entries before ``cutoff`` and predict the duration of each entry at or after it.

    The log-linear model has a separate intercept per job and one growth rate shared by all jobs.
    """
    entries = load_table(spark, data_dir, "perf_metrics").dropna(
        subset=["job_name", "entry_time"]
    )
    cutoff_ts = lit(cutoff).cast("timestamp_ltz")
    days_since_cutoff = (
        unix_seconds("entry_time") - unix_seconds(cutoff_ts)
    ) / SECONDS_PER_DAY
    is_before_cutoff = col("entry_time") < cutoff_ts

    train_df = entries.filter(is_before_cutoff & (col("duration") > 0))
    model = fit_log_linear(
        train_df, col("job_name"), [days_since_cutoff], col("duration")
    )
    forecast_df = entries.filter(~is_before_cutoff).select(
        "entry_id", "job_name", "entry_time", "duration"
    )
    return model.predict(forecast_df, "predicted_seconds")

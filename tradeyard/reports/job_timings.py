"""Job duration reports built from the job timings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tradeyard import duckdb_sql as sql
from tradeyard.functions.casts import AMOUNT_TOTAL_TYPE
from tradeyard.functions.dates import utc_month
from tradeyard.operators.ordered import with_trailing_aggregates
from tradeyard.operators.quantiles import exact_percentiles
from tradeyard.sources.tables import load_table

BASELINE_RUNS = 10


def job_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and total, exact median, p95 and max duration per job and UTC month."""
    runs_df = load_table(spark, data_dir, "perf_metrics").filter(
        col("entry_time").isNotNull()
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    monthly_df = runs_df.withColumn("run_month", utc_month("entry_time"))
    return exact_percentiles(
        monthly_df, ["job_name", "run_month"], "duration", percentiles
    ).select(
        "job_name",
        "run_month",
        col("value_count").alias("run_count"),
        col("value_sum").cast(AMOUNT_TOTAL_TYPE).alias("total_seconds"),
        *percentiles,
    )


JOB_DURATION_SUMMARY_SQL = f"""
    SELECT job_name, strftime({sql.to_utc("entry_time")}, '%Y-%m') AS run_month,
           count(*) AS run_count,
           {sql.total("duration")} AS total_seconds,
           list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
           list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_seconds,
           max(duration) AS max_seconds
    FROM perf_metrics
    WHERE duration IS NOT NULL AND entry_time IS NOT NULL
    GROUP BY job_name, run_month
"""


def slow_job_runs(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Return runs that took over ``factor`` times the mean of the job's previous ten runs."""
    runs_df = load_table(spark, data_dir, "perf_metrics").dropna()
    trailing_df = with_trailing_aggregates(
        runs_df,
        ["entry_time", "entry_id"],
        BASELINE_RUNS,
        {"recent_runs": count("duration"), "recent_seconds": F.sum("duration")},
        partition_by=["job_name"],
    )
    baseline = (col("recent_seconds") / BASELINE_RUNS).cast("decimal(19,3)")
    return (
        trailing_df.filter(col("recent_runs") == BASELINE_RUNS)
        .withColumn("baseline_seconds", baseline)
        .select("entry_id", "job_name", "entry_time", "duration", "baseline_seconds")
        .filter(col("duration") > col("baseline_seconds") * factor)
    )


SLOW_RUNS_SQL = f"""
    SELECT entry_id, job_name, {sql.to_utc("entry_time")} AS entry_time, duration,
           (0.1 * sum(duration) OVER recent)::DECIMAL(19,3) AS baseline_seconds
    FROM perf_metrics
    WHERE job_name IS NOT NULL AND duration IS NOT NULL AND entry_time IS NOT NULL
    WINDOW recent AS (
        PARTITION BY job_name ORDER BY entry_time, entry_id
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent = 10 AND duration > 2 * baseline_seconds
"""

"""Price prediction for car offers, including those with no listed price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log, substring_index, when

from tradeyard.functions.text import normalize_key
from tradeyard.operators.regression import fit_log_linear
from tradeyard.sources.tables import load_table

# Every fifth model year is held out from training for evaluation.
HOLDOUT_YEARS = 5


def predict_car_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each offer's price from its make, model year and horsepower.

    The log-linear model assumes a constant annual depreciation rate, a power law in horsepower and
    a separate intercept per make. Offers without a year or a valid horsepower are excluded.
    """
    year = col("year")
    horsepower = col("engine_hp")
    price = when(col("price").rlike(r"^\d{1,15}\z"), col("price").cast("bigint"))
    is_training = coalesce(price > 0, lit(False)) & (year % HOLDOUT_YEARS != 0)
    offers = (
        load_table(spark, data_dir, "cars")
        .filter(year.isNotNull() & (horsepower > 0) & (horsepower < float("inf")))
        .withColumn("is_training", is_training)
    )
    # Some offers include the model name in quotes after the make.
    make = normalize_key(substring_index("car", '"', 1))
    model = fit_log_linear(
        offers.filter("is_training"), make, [year, log(horsepower)], price
    )
    return model.predict(offers, "predicted_price")

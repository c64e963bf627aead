"""Counterparty segmentation by traded currency mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tradeyard.operators.clustering import fit_centroids, find_nearest_centroid
from tradeyard.runtime.workspace import materialize
from tradeyard.schemas import LISTED_CURRENCIES
from tradeyard.sources.tables import load_table


def segment_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparties by their share of trades in each listed currency.

    Centroid i is initialized to the one-hot vector of the i-th currency, so segment numbers keep
    their meaning across runs.
    """
    currency = col("trade_ccy")
    shares = {
        f"share_{code.lower()}": count_if(currency == code) / count("*")
        for code in LISTED_CURRENCIES
    }
    profiles = materialize(
        load_table(spark, data_dir, "booked_trades")
        .filter(col("counterparty_id").isNotNull() & currency.isin(*LISTED_CURRENCIES))
        .groupBy("counterparty_id")
        .agg(
            count("*").alias("trade_count"),
            *[shares[name].alias(name) for name in shares],
        ),
        "currency_mix",
    )
    centroids = fit_centroids(
        profiles, list(shares), start=np.identity(len(shares)).tolist()
    )
    return profiles.withColumn(
        "segment_no", find_nearest_centroid(list(shares), centroids)["cluster"]
    )

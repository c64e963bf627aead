"""Counterparty reports: source-to-target reconciliation and entity resolution of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.counterparties import as_source
from tradeyard.functions.casts import AMOUNT_TOTAL_TYPE
from tradeyard.functions.text import normalize_key
from tradeyard.operators.compare import differences
from tradeyard.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tradeyard.operators.joins import skew_aware_join
from tradeyard.sources.tables import load_table


def diff_counterparty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ID and field in which the target table differs from its source."""
    source = load_table(spark, data_dir, "cpty").drop("region")
    return differences(
        source, as_source(load_table(spark, data_dir, "counterparty")), "cpty_id"
    )


COUNTERPARTY_DIFFERENCES_SQL = """
    WITH pairs AS (SELECT * FROM cpty JOIN counterparty ON cpty_id = counterpartyid)
    SELECT cpty_id, 'only_in_source' AS difference, NULL AS source_value, NULL AS target_value
    FROM cpty ANTI JOIN counterparty ON cpty_id = counterpartyid
    UNION ALL
    SELECT counterpartyid, 'only_in_target', NULL, NULL
    FROM counterparty ANTI JOIN cpty ON cpty_id = counterpartyid
    UNION ALL
    SELECT cpty_id, 'short_name', short_name, shortname
    FROM pairs WHERE short_name IS DISTINCT FROM shortname
    UNION ALL
    SELECT cpty_id, 'full_name', full_name, fullname
    FROM pairs WHERE full_name IS DISTINCT FROM fullname
    UNION ALL
    SELECT cpty_id, 'external_id', external_id, extid
    FROM pairs WHERE external_id IS DISTINCT FROM extid
"""


def consolidate_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty record with the master ID and trade totals of its firm.

    Records belong to the same firm if they are transitively linked by external ID or full name,
    ignoring case and leading or trailing spaces. The master ID is the firm's smallest ``cpty_id``.
    """
    counterparties = load_table(spark, data_dir, "cpty")
    edges = build_edges_by_shared_value(
        counterparties,
        "cpty_id",
        [normalize_key("external_id"), normalize_key("full_name")],
    )
    firms = connected_components(edges).toDF("cpty_id", "master_id", "entry_count")

    trades = load_table(spark, data_dir, "booked_trades")
    counterparty_totals = trades.groupBy(col("counterparty_id").alias("cpty_id")).agg(
        count("*").alias("trades"), F.sum("trade_amount").alias("amount")
    )
    firm_totals = (
        firms.join(counterparty_totals, "cpty_id")
        .groupBy("master_id")
        .agg(F.sum("trades").alias("trades"), F.sum("amount").alias("amount"))
    )
    return skew_aware_join(firms, firm_totals, "master_id").select(
        "cpty_id",
        "master_id",
        "entry_count",
        coalesce("trades", lit(0)).alias("firm_trade_count"),
        col("amount").cast(AMOUNT_TOTAL_TYPE).alias("firm_amount"),
    )


CONSOLIDATED_FIRMS_SQL = f"""
    WITH RECURSIVE
    keyed AS (
        SELECT cpty_id, 'id' AS kind, {sql.code("lower(external_id)")} AS value FROM cpty
        UNION ALL
        SELECT cpty_id, 'name', {sql.code("lower(full_name)")} FROM cpty
    ),
    matches(a, b) AS (SELECT x.cpty_id, y.cpty_id FROM keyed x JOIN keyed y USING (kind, value)),
    reach(cpty_id, other) AS (
        SELECT cpty_id, cpty_id FROM cpty
        UNION
        SELECT cpty_id, b FROM reach JOIN matches ON a = other
    ),
    firms AS (
        SELECT cpty_id, min(other) AS master_id, count(*) AS entry_count FROM reach GROUP BY ALL
    ),
    totals AS (
        SELECT master_id, count(trade_id) AS firm_trade_count,
               {sql.total("trade_amount")} AS firm_amount
        FROM firms LEFT JOIN booked_trades ON counterparty_id = cpty_id
        GROUP BY ALL
    )
    SELECT * FROM firms JOIN totals USING (master_id)
"""

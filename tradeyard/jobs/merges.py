"""Upsert and deduplication jobs that maintain one current row per key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.counterparties import as_target
from tradeyard.functions.casts import to_amount
from tradeyard.functions.dates import utc_month
from tradeyard.functions.text import normalize_key, trim_to_null
from tradeyard.operators.compare import MERGE_ACTIONS, merge_by_key
from tradeyard.operators.copies import deduplicate_rows, get_removed_duplicates
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.runtime.workspace import new_work_folder
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.files import append_load, write_parquet
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.tables import create_table, restore_table
from tradeyard.sinks.upserts import upsert_latest
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.sources.tables import load_table

log = logging.getLogger(__name__)


def upsert_trade_corrections(
    spark: SparkSession,
    lines: DataFrame,
    load_id: str,
    table: str,
    path: str,
    rejects: str,
) -> DataFrame:
    """Upsert a batch of feed lines into the table of current trade versions and return the table.

    The latest delivery wins, with ties broken by highest line id, so loads are idempotent and may
    arrive out of order. Lines without a guid go to ``rejects``. The table is partitioned by
    currency and then delivery month: corrections mostly affect recent trades, so older partitions
    are left untouched.
    """
    updates_df = lines.select(
        normalize_key("guid").alias("guid"),
        "line_id",
        "delivered_at",
        to_amount("amount").alias("trade_amount"),
        trim_to_null("ccy").alias("trade_ccy"),
        utc_month("delivered_at").alias("delivery_month"),
    ).filter(col("guid").isNotNull())
    if not restore_table(spark, table, path):
        create_table(
            spark, table, updates_df.schema, path, ["trade_ccy", "delivery_month"]
        )
    target_table = PartitionedTable(spark, table)
    run_concurrently(
        spark,
        lambda: upsert_latest(
            target_table, updates_df, "guid", ["delivered_at", "line_id"]
        ),
        lambda: append_load(
            lines.filter(normalize_key("guid").isNull()), rejects, load_id
        ),
    )
    return target_table.read().drop("delivery_month")


def upsert_counterparties(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert source counterparties into the target table and return it with each row's action.

    The first run is seeded from the ``counterparty`` table. The target table is replaced
    atomically.
    """
    schema = f"{TABLE_SCHEMAS['counterparty']}, action string"
    table = VersionedTable(
        spark, target or new_work_folder(spark, "counterparties"), schema
    )
    source_df = as_target(load_table(spark, data_dir, "cpty"))
    existing_df = (
        table.read() if table.exists() else load_table(spark, data_dir, "counterparty")
    )
    table.replace(merge_by_key(existing_df, source_df, "counterpartyid"))

    merged_df = table.read()
    action_counts = [
        count_if(col("action") == action).alias(action) for action in MERGE_ACTIONS
    ]
    log.info(
        "merged counterparties: %s", merged_df.agg(*action_counts).first().asDict()
    )
    return merged_df


MERGED_COUNTERPARTIES_SQL = """
    SELECT cpty_id AS counterpartyid, short_name AS shortname, full_name AS fullname,
           external_id AS extid,
           CASE WHEN old.counterpartyid IS NULL THEN 'inserted'
                WHEN short_name IS NOT DISTINCT FROM old.shortname
                 AND full_name IS NOT DISTINCT FROM old.fullname
                 AND external_id IS NOT DISTINCT FROM old.extid THEN 'unchanged'
                ELSE 'updated'
           END AS action
    FROM cpty LEFT JOIN counterparty AS old ON cpty_id = old.counterpartyid
    UNION ALL
    SELECT *, 'kept' FROM counterparty ANTI JOIN cpty ON cpty_id = counterpartyid
"""


def remove_double_loaded_trades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate trades that differ only by id, keeping the lowest id and a ``copies`` count.

    The result is written to ``<target>/repaired`` and returned. ``<target>/removed`` maps each
    dropped id to the retained id, so that downstream references can be updated.
    """
    target = target or new_work_folder(spark, "repaired_trades")
    trades = load_table(spark, data_dir, "booked_trades")
    deduplicated_df = deduplicate_rows(trades, "trade_id")
    repaired_df = write_parquet(deduplicated_df, filesystem.join(target, "repaired"))
    write_parquet(
        get_removed_duplicates(trades, repaired_df, "trade_id"),
        filesystem.join(target, "removed"),
    )
    return repaired_df


DEDUPLICATED_TRADES_SQL = f"""
    SELECT min(trade_id) AS trade_id, trade_type, trade_amount, trade_ccy,
           {sql.to_utc("trade_date")} AS trade_date, trader_id, counterparty_id, count(*) AS copies
    FROM booked_trades
    GROUP BY ALL
"""

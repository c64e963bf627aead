"""Spot checks of the account file before an erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct, when

from tradeyard.feeds.accounts import SPOT_CHECK_POSITIONS
from tradeyard.functions.text import empty_to_null
from tradeyard.operators.ordered import get_rows_at_positions
from tradeyard.sources.tables import load_table


def account_keys_at_positions(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = SPOT_CHECK_POSITIONS
) -> DataFrame:
    """Return the personal ID (``cpr``) at each position and how many rows erasing it would delete.

    Positions are zero-based and wrap around past the end of the file. A null or empty ID deletes
    no rows.
    """
    accounts = load_table(spark, data_dir, "bank_accounts").select("line_id", "cpr")
    sampled = get_rows_at_positions(accounts, ["line_id"], positions)

    # Rows without a cpr join on their own line_id, so the inner join does not drop them.
    cpr = empty_to_null("cpr")
    join_key = struct(
        cpr.alias("cpr"), when(cpr.isNull(), col("line_id")).alias("line")
    )
    # The sample has one row per position, which bounds the broadcast size.
    matched = accounts.select(join_key.alias("holder")).join(
        broadcast(sampled.withColumn("holder", join_key)), "holder"
    )
    return matched.groupBy("asked_position", "row_no", "line_id", "cpr").agg(
        count("holder.cpr").alias("holder_rows")
    )


KEYS_AT_POSITIONS_SQL = f"""
    WITH numbered AS (
        SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_no, line_id, cpr,
               count(nullif(cpr, '')) OVER (PARTITION BY cpr) AS holder_rows
        FROM bank_accounts
    )
    SELECT asked_position::BIGINT AS asked_position, numbered.*
    FROM unnest({list(SPOT_CHECK_POSITIONS)}) AS asked(asked_position)
    JOIN numbered ON row_no = asked_position % (SELECT greatest(count(*), 1) FROM bank_accounts)
"""

"""Ingestion of trade deliveries with different CSV dialects and schemas into one table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from tradeyard.errors import InvalidRequest
from tradeyard.operators.checks import RowCountObserver
from tradeyard.runtime import filesystem
from tradeyard.schemas import TRADE_FIELDS
from tradeyard.sources.csv_files import IS_MALFORMED, SOURCE_LOCATION, read_csv
from tradeyard.sources.csv_format import CsvFormat
from tradeyard.sources.parquet_files import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """The CSV files with headers under ``source``, and their dialect (see ``CsvFormat``)."""

    name: str
    source: str
    separator: str = ","
    quote: str = '"'
    multiline: bool = False


def load_mixed_csv_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], target: str
) -> DataFrame:
    """Write the records of all deliveries to ``target`` in a single scan, and return them.

    Columns are matched by header name and kept as strings; columns missing from a file are null.
    Malformed records go to the ``is_rejected=true`` partition with null fields, but keep their
    ``raw_record`` and ``source_file``, and their ``line_id`` if they start with a number. The job
    fails unless every record read is in one of the two partitions.
    """
    if not deliveries:
        raise InvalidRequest("there are no deliveries")
    for delivery in deliveries:
        filesystem.require_disjoint_paths(spark, delivery.source, target)
    observer = RowCountObserver(
        reduce(DataFrame.unionByName, [_read(spark, d) for d in deliveries])
    )
    observer.rows.write.partitionBy("is_rejected").parquet(target)

    written_df = read_parquet(spark, target, observer.rows.schema)
    counts = dict(written_df.groupBy("is_rejected").count().collect())
    observer.require(
        sum(counts.values()), "records read and records loaded or rejected"
    )
    log.info(
        "loaded %d records and rejected %d", counts.get(False, 0), counts.get(True, 0)
    )
    return written_df


def _read(spark: SparkSession, delivery: Delivery) -> DataFrame:
    csv_format = CsvFormat(
        True, delivery.separator, delivery.quote, multiline=delivery.multiline
    )
    raw_df = read_csv(
        spark,
        delivery.source,
        None,
        csv_format,
        required=["line_id"],
        extra=[SOURCE_LOCATION, IS_MALFORMED],
    )
    is_rejected = col(IS_MALFORMED).isNotNull()
    first_field = substring_index(IS_MALFORMED, delivery.separator, 1)
    missing_cols = dict.fromkeys(
        set(TRADE_FIELDS).difference(raw_df.columns), lit(None).cast("string")
    )
    return raw_df.withColumns(missing_cols).select(
        lit(delivery.name).alias("delivery"),
        coalesce("line_id", first_field).try_cast("bigint").alias("line_id"),
        is_rejected.alias("is_rejected"),
        *TRADE_FIELDS,
        when(is_rejected, col(SOURCE_LOCATION)["file"]).alias("source_file"),
        col(IS_MALFORMED).alias("raw_record"),
    )

"""Read Parquet datasets with an explicit schema, including datasets that do not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeyard.functions.names import column
from tradeyard.runtime import filesystem
from tradeyard.schemas import Schema, as_struct


def read_parquet(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read exactly the columns in ``schema``, including partition columns.

    Returns an empty DataFrame if ``folder`` does not exist. The explicit schema skips inference,
    so a partition value such as 001 stays a string and no file is opened to determine the types.
    """
    schema = as_struct(schema)
    if not filesystem.exists(spark, folder):
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(filesystem.escape_glob(folder))
    return df.select(*map(column, schema.names))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_struct = lit(None).cast(as_struct(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)

"""Jobs that flatten nested customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard import duckdb_sql as sql
from tradeyard.operators.mapping import MappingEntries, apply_mapping
from tradeyard.runtime import filesystem
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.files import write_csv
from tradeyard.sources.csv_files import read_partitioned_csv
from tradeyard.sources.csv_format import MULTILINE_CSV
from tradeyard.sources.json_files import read_json
from tradeyard.sources.tables import load_table

# Flattens a customer to a contact. The zip is also kept as a string for its zeros and suffix.
CONTACT_MAPPING = (
    ("last_name", "surname", "string"),
    ("first_name", "given_name", "string"),
    ("address.city", "city", "string"),
    ("address.state", "state", "string"),
    ("address.zip", "zip", "string"),
    ("address.zip", "zip_number", "int"),
)


def map_nested_customers(
    spark: SparkSession,
    data_dir: str,
    mapping: MappingEntries = CONTACT_MAPPING,
    strict: bool = False,
) -> DataFrame:
    """Select, rename and cast customer fields, including nested ones, according to ``mapping``."""
    return apply_mapping(
        load_table(spark, data_dir, "customer_records"), mapping, strict=strict
    )


CONTACTS_SQL = f"""
    SELECT last_name AS surname, first_name AS given_name, address.city, address.state, address.zip,
           {sql.to_integer("address.zip")} AS zip_number
    FROM customer_records
"""


def customers_to_state_city_folders(
    spark: SparkSession, source: str, target: str, whole_files: bool = False
) -> DataFrame:
    """Overwrite ``target`` with customers as CSV partitioned by state and city, and return them.

    The source files are JSON Lines or, with ``whole_files``, one JSON array of records each.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    customers_df = read_json(
        spark, source, TABLE_SCHEMAS["customer_records"], whole_files=whole_files
    )
    flattened_df = customers_df.select(
        "first_name",
        "last_name",
        "address.street",
        "address.zip",
        "address.state",
        "address.city",
    )
    write_csv(flattened_df, target, partition_by=["state", "city"], mode="overwrite")
    return read_partitioned_csv(spark, target, flattened_df.schema, MULTILINE_CSV)

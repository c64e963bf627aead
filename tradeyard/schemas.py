"""File layouts and table schemas for the back-office datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StructType

from tradeyard.functions.names import quoted

# A schema given as a StructType or a Spark DDL string.
Schema = StructType | str

# The fields of a trade file in file order. Older files have no guid.
TRADE_FIELDS = (
    "guid",
    "trade_type",
    "amount",
    "ccy",
    "trade_date",
    "trader_id",
    "cpty_id",
)

# The fields of a trade in the JSON feed, where the amount is named "trade_amount".
JSON_TRADE_FIELDS = (
    "trade_type",
    "trade_amount",
    "ccy",
    "trade_date",
    "trader_id",
    "cpty_id",
)

# The currencies that the trade table has partitions for.
LISTED_CURRENCIES = ("DKK", "USD", "SEK", "EUR", "GBP")

# Positional column names for the headerless watchlist file.
WATCHLIST_CELLS = tuple(f"c{position}" for position in range(61))


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_string_schema(column_names: Iterable[str]) -> str:
    """Return a DDL schema with a string column for each of ``column_names``."""
    return ", ".join(f"{quoted(name)} string" for name in column_names)


# Schema of a trade file that includes a line_id column.
NUMBERED_LINE_SCHEMA = f"line_id bigint, {build_string_schema(TRADE_FIELDS)}"

TABLE_SCHEMAS = {
    # Trade CSV lines, split into fields but not cleaned; line_id is unique and defines their order.
    "fx_trades": (
        f"line_id bigint, file_name string, delivered_at timestamp, {build_string_schema(TRADE_FIELDS)}"
    ),
    # Unparsed lines of the JSON trade feed.
    "trade_json_lines": "line_id bigint, file_name string, body string",
    # The relational trade table; trade_id is unique and increases in insertion order.
    "booked_trades": (
        "trade_id bigint, trade_type string, trade_amount decimal(18,2), trade_ccy string, "
        "trade_date timestamp, trader_id bigint, counterparty_id bigint"
    ),
    # The source table of counterparties, keyed by cpty_id.
    "cpty": (
        "cpty_id bigint, short_name string, full_name string, external_id string, region string"
    ),
    # A possibly stale replica of cpty with different column names.
    "counterparty": "counterpartyid bigint, shortname string, fullname string, extid string",
    # Lines of the account file; cpr is the holder's personal ID number and is not unique.
    "bank_accounts": (
        "line_id bigint, balance bigint, ccy string, bank_account_id bigint, cpr string"
    ),
    # Requests to delete rows where the column named by key_name equals key_value; has duplicates.
    "erasure_requests": (
        "request_id bigint, key_name string, key_value string, requested_at timestamp"
    ),
    # Lines of the sparse watchlist file, in line_id order.
    "watchlist_rows": f"line_id bigint, {build_string_schema(WATCHLIST_CELLS)}",
    # Nested customer records, with no primary key.
    "customer_records": (
        "first_name string, last_name string, "
        "address struct<street: string, city: string, state: string, zip: string>"
    ),
    # Stock quote JSON files, one per row; file_id increases in arrival order.
    "quote_files": "file_id bigint, body string",
    # Car listings, with no primary key.
    "cars": "car string, year bigint, engine_hp double, price string",
    # Job timings in seconds, keyed by entry_id.
    "perf_metrics": (
        "entry_id bigint, job_name string, duration decimal(18,2), entry_time timestamp"
    ),
}

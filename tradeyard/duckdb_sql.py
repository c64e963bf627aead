"""DuckDB SQL equivalents of the feed cleaning rules.

Queries that can be expressed in SQL have a reference ``*_SQL`` constant next to them, and the tests
compare the two results. Those statements share the fragments defined here. No job runs them.
"""

from __future__ import annotations

from tradeyard.functions.text import BLANK_MARKERS


def amount(expr: str) -> str:
    """Text read as decimal(18,2)."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return _cast_if_matches(expr, pattern, "DECIMAL(18,2)")


def to_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer."""
    return _cast_if_matches(expr, r"\s*[+-]?\d+\s*", data_type)


def code(expr: str) -> str:
    """Return SQL that trims surrounding spaces and converts an empty result to null."""
    return f"nullif(trim({expr}, ' '), '')"


def to_date(expr: str) -> str:
    """Return SQL that parses a dd-MM-yyyy string as a date."""
    trimmed = f"trim({expr}, ' ')"
    return (
        rf"CASE WHEN regexp_full_match({trimmed}, '\d\d-\d\d-\d{{4}}') "
        f"AND {trimmed} NOT LIKE '%-0000' THEN try_strptime({trimmed}, '%d-%m-%Y')::DATE END"
    )


def to_utc(expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def total(expr: str) -> str:
    """Return SQL that sums amounts exactly, as decimal(28,2)."""
    return f"sum({expr})::DECIMAL(28,2)"


def blank_to_null(expr: str) -> str:
    """Return SQL that converts a blank watchlist value to null."""
    markers = ", ".join(f"'{marker}'" for marker in BLANK_MARKERS)
    return f"CASE WHEN {expr} NOT IN ({markers}) THEN {expr} END"


def erasure_keys_query(key_name: str) -> str:
    """Return a query for the non-empty key values of erasure requests with this ``key_name``."""
    predicate = f"key_name = '{key_name}' AND key_value <> ''"
    return f"SELECT key_value FROM erasure_requests WHERE {predicate}"


def json_number(path: str, data_type: str = "DOUBLE") -> str:
    """Return SQL for the unquoted number at ``path`` in ``quote``; BIGINT accepts only integers."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if data_type == "DOUBLE" else "")
    cast_expr = f"TRY_CAST(json_extract_string(quote, '$.{path}') AS {data_type})"
    return (
        f"CASE WHEN json_type(quote, '$.{path}') IN ({json_types}) THEN {cast_expr} END"
    )


def json_timestamp(path: str) -> str:
    """Return SQL for the ISO 8601 timestamp (with offset) at ``path`` in ``quote``, in UTC."""
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return to_utc(
        _cast_if_matches(
            f"json_extract_string(quote, '$.{path}')", pattern, "TIMESTAMPTZ"
        )
    )


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {data_type}), NULL)"


# Select list that maps raw feed fields to the trade table schema.
TYPED_TRADE_COLUMNS = f"""
    trade_type,
    {amount("amount")} AS trade_amount,
    {code("ccy")} AS trade_ccy,
    ({to_date("trade_date")})::TIMESTAMP AS trade_date,
    {to_integer("trader_id")} AS trader_id,
    {to_integer("cpty_id")} AS counterparty_id
"""

# Predicate that checks a feed row against the trade table's column widths.
FITS_TRADE_TABLE = (
    "coalesce(length(trade_type), 0) <= 30 AND coalesce(length(trim(ccy, ' ')), 0) <= 3"
)

# JSON feed records, with fields renamed to match the CSV feed.
JSON_TRADES = """
    SELECT line_id,
           item->>'trade_type' AS trade_type,
           item->>'trade_amount' AS amount,
           item->>'ccy' AS ccy,
           item->>'trade_date' AS trade_date,
           item->>'trader_id' AS trader_id,
           item->>'cpty_id' AS cpty_id
    FROM (SELECT line_id, TRY_CAST(body AS JSON) AS item FROM trade_json_lines)
    WHERE json_type(item) = 'OBJECT'
"""

# One row per quote object: file_id, quote_no, quote.
QUOTE_OBJECTS = """
    SELECT * FROM (
        SELECT file_id,
               (generate_subscripts(elements, 1) - 1)::INTEGER AS quote_no,
               unnest(elements) AS quote
        FROM (
            SELECT file_id,
                   CASE json_type(document)
                       WHEN 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document]
                   END AS elements
            FROM (SELECT file_id, TRY_CAST(body AS JSON) AS document FROM quote_files)
        )
    )
    WHERE json_type(quote) = 'OBJECT'
"""

# Watchlist lines that belong to a record, with record_line and entity_id forward-filled.
RECORD_LINES = f"""
    SELECT *,
           max(CASE WHEN {blank_to_null("c0")} IS NOT NULL THEN line_id END) OVER above AS record_line,
           last_value({blank_to_null("c0")} IGNORE NULLS) OVER above AS entity_id
    FROM watchlist_rows
    WINDOW above AS (ORDER BY line_id)
    QUALIFY record_line IS NOT NULL
"""

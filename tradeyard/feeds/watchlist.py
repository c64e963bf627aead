"""Parsing for the watchlist feed, a sparse, headerless file of changes to a list of persons.

A record starts at each line that has an entity id and continues until the next such line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tradeyard.functions.text import blank_to_null
from tradeyard.operators.ordered import running_last, with_running_aggregates
from tradeyard.schemas import WATCHLIST_CELLS

# Maps the field names used by jobs to the positional columns of the file.
FIELD_TO_COLUMN = {
    "entity_id": "c0",
    "action": "c1",
    "status": "c4",
    "given_name": "c8",
    "middle_name": "c9",
    "family_name": "c10",
    "category": "c12",
    "country": "c48",
    "related_id": "c55",
}
DELETE_ACTION = "del"
RESTRICTED_CATEGORY = "Restricted"


def nullify_blank_cells(lines_df: DataFrame) -> DataFrame:
    """Replace blank values with null in every watchlist column."""
    return lines_df.withColumns({name: blank_to_null(name) for name in WATCHLIST_CELLS})


def assign_lines_to_records(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Return ``line_id, record_line, entity_id`` and the given fields, with blanks as null.

    ``record_line`` and ``entity_id`` are forward-filled from the first line of each record. Lines
    before the first record are dropped.
    """
    fields_df = lines_df.select(
        "line_id",
        *[
            blank_to_null(FIELD_TO_COLUMN[name]).alias(name)
            for name in ("entity_id", *fields)
        ],
    )
    is_record_start = col("entity_id").isNotNull()
    forward_fills = {
        "record_line": running_last(when(is_record_start, col("line_id"))),
        "entity_id": running_last(col("entity_id")),
    }
    return with_running_aggregates(fields_df, ["line_id"], forward_fills).filter(
        col("record_line").isNotNull()
    )

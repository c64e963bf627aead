"""Reports on the relationship graph of watchlist parties. Deleted records are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.watchlist import RESTRICTED_CATEGORY, assign_lines_to_records
from tradeyard.operators.components import connected_components
from tradeyard.operators.distances import find_nearest_sources
from tradeyard.runtime.workspace import stored
from tradeyard.sources.tables import load_table


def watchlist_related_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related parties into connected components, each labelled by its smallest party ID."""
    watchlist_df = assign_lines_to_records(
        load_table(spark, data_dir, "watchlist_rows"), "related_id"
    )
    edges_df = watchlist_df.select("entity_id", coalesce("related_id", "entity_id"))
    return connected_components(edges_df).toDF("party_id", "group_id", "group_size")


_RELATIONS = f"""
    lines AS (SELECT entity_id, {sql.blank_to_null("c55")} AS related_id, c12 FROM ({sql.RECORD_LINES})),
    links AS (
        SELECT entity_id AS a, coalesce(related_id, entity_id) AS b FROM lines
        UNION
        SELECT coalesce(related_id, entity_id), entity_id FROM lines
    )
"""
RELATED_GROUPS_SQL = f"""
    WITH RECURSIVE {_RELATIONS},
    labels(party_id, group_id) USING KEY (party_id) AS (
        SELECT DISTINCT a, a FROM links
        UNION ALL
        SELECT b, min(changed.group_id)
        FROM labels AS changed
        JOIN links ON a = changed.party_id
        JOIN recurring.labels AS known ON known.party_id = b
        WHERE changed.group_id < known.group_id
        GROUP BY b
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""


def watchlist_distance_to_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops from each party to the nearest restricted entity.

    Parties with no path to a restricted entity are excluded. Ties are broken by the smallest
    entity ID.
    """
    watchlist_df = assign_lines_to_records(
        load_table(spark, data_dir, "watchlist_rows"), "related_id", "category"
    )
    is_restricted = col("category") == RESTRICTED_CATEGORY
    relevant_df = watchlist_df.filter(is_restricted | col("related_id").isNotNull())
    with stored(
        relevant_df.select("entity_id", "related_id", "category"), "relations"
    ) as relations_df:
        edges_df = relations_df.select("entity_id", "related_id")
        nearest_df = find_nearest_sources(
            edges_df, relations_df.filter(is_restricted).select("entity_id")
        )
    return nearest_df.toDF("party_id", "hops", "nearest_id")


DISTANCE_TO_RESTRICTED_SQL = f"""
    WITH RECURSIVE {_RELATIONS},
    reached(party_id, hops, nearest_id) USING KEY (party_id) AS (
        SELECT DISTINCT entity_id, 0, entity_id FROM lines WHERE c12 = 'Restricted'
        UNION ALL
        SELECT b, min(frontier.hops) + 1, min(frontier.nearest_id)
        FROM reached AS frontier
        JOIN links ON a = frontier.party_id
        ANTI JOIN recurring.reached AS known ON known.party_id = b
        GROUP BY b
    )
    SELECT * FROM reached
"""

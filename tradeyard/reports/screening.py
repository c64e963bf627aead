"""Screening customers against the watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    struct,
    substring,
)

from tradeyard.feeds.watchlist import assign_lines_to_records
from tradeyard.functions.text import normalize_key
from tradeyard.operators.joins import skew_aware_join
from tradeyard.operators.similar_text import find_pairs_within_edit_distance
from tradeyard.runtime.workspace import materialize, stored
from tradeyard.sources.tables import load_table


def screen_customers_against_watchlist(
    spark: SparkSession, data_dir: str, edits: int = 2
) -> DataFrame:
    """Return the record count, matching entity count and closest match for each customer name.

    Names are compared with every current or historical name and alias of an entity. They match if
    the given names share an initial and the family names are within edit distance ``edits``,
    ignoring case and leading or trailing spaces. The closest match has the lowest edit distance,
    with ties broken by the smallest entity ID.
    """

    def extract_initial(col_name: str) -> Column:
        return substring(normalize_key(col_name), 1, 1).alias("initial")

    names = load_table(spark, data_dir, "customer_records").groupBy(
        "first_name", "last_name"
    )
    names = names.agg(count("*").alias("customer_count"))
    names = names.select(
        "*", extract_initial("first_name"), normalize_key("last_name").alias("family")
    )
    names = materialize(names, "customer_names")

    watchlist_df = assign_lines_to_records(
        load_table(spark, data_dir, "watchlist_rows"), "given_name", "family_name"
    )
    alias_col = normalize_key("family_name").alias("alias")
    aliases_df = watchlist_df.select(
        extract_initial("given_name"), alias_col, "entity_id"
    )
    with stored(aliases_df.dropna().distinct(), "aliases") as distinct_aliases_df:
        pairs_df = find_pairs_within_edit_distance(
            names, "family", distinct_aliases_df, "alias", ["initial"], edits
        )
        per_name_df = (
            pairs_df.join(distinct_aliases_df, ["initial", "alias"])
            .groupBy("initial", "family")
            .agg(
                count_distinct("entity_id").alias("entities"),
                F.min(struct("edits", "entity_id")).alias("closest"),
            )
        )
        matches_df = materialize(per_name_df, "matches")
    return skew_aware_join(names, matches_df, ["initial", "family"]).select(
        "first_name",
        "last_name",
        "customer_count",
        coalesce("entities", lit(0)).alias("entity_count"),
        "closest.*",
    )

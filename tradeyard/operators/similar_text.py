"""String similarity join on edit distance (Li et al., 2011: Pass-Join).

If a string is split into k + 1 segments, any k edits leave at least one segment unchanged. Only
strings that share a segment at nearly the same position therefore need to be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, levenshtein, lit, struct, when

from tradeyard.functions.names import column


def find_pairs_within_edit_distance(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    on: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return the distinct string pairs that have equal ``on`` keys and are within ``max_edits``.

    The output has the ``on`` columns, both strings and their distance as ``edits``. An edit
    inserts, deletes or replaces one code point. Nulls never match. Both sides are deduplicated
    before the join, so a frequent string costs no more than a rare one.
    """

    def build_segment(
        text: Column, index: int, shift: int = 0, length_diff: int = 0
    ) -> Column:
        """Build the join key for segment ``index`` of a string ``length_diff`` shorter than ``text``.

        The segment's content is read from ``text``, offset by ``shift``.
        """
        length = F.length(text) - length_diff
        start, end = (
            (length * i / (max_edits + 1)).cast("int") for i in (index, index + 1)
        )
        in_bounds = (length >= 0) & (start + shift >= 0)
        content = when(in_bounds, text.substr(start + shift + 1, end - start)).alias(
            "_piece"
        )
        return struct(length.alias("_size"), lit(index).alias("_number"), content)

    # Some unchanged segment has no more edits than segments before it, and likewise after it.
    # This bounds the shifts and length differences to probe.
    probe_segments = [
        build_segment(column(left_col), index, shift, length_diff)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        for length_diff in range(
            shift - max_edits + index, shift + max_edits - index + 1
        )
    ]
    index_segments = [
        build_segment(column(right_col), index) for index in range(max_edits + 1)
    ]
    probe_df, index_df = (
        df.select(*map(column, [*on, text_col]))
        .distinct()
        .select("*", inline(array(*segments)))
        for df, text_col, segments in (
            (left, left_col, probe_segments),
            (right, right_col, index_segments),
        )
    )
    distance = levenshtein(column(left_col), column(right_col), max_edits).alias(
        "edits"
    )
    candidates = probe_df.join(index_df, [*on, "_size", "_number", "_piece"])
    pairs = candidates.select(*map(column, [*on, left_col, right_col]), distance)
    return pairs.filter(col("edits") >= 0).distinct()

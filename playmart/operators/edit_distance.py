"""Fuzzy-match strings by edit distance without a cross join.

If a string is split into k + 1 segments, k edits leave at least one intact, with a bounded shift.
Strings are therefore joined on (length, segment index, segment), and edit distance is computed only
for those candidate pairs. No match is missed. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return distinct row pairs that match on ``on`` and have strings within ``max_distance``.

    Adds ``distance``, the Levenshtein distance between the strings in code points. Apart from the
    join keys in ``on``, the two sides must not share column names.
    """
    num_segments = max_distance + 1

    def extract_segment(column: str, shift: Column) -> Column:
        """Extract segment ``_number``, offset by ``shift``, assuming a length of ``_length``."""
        start = F.expr(f"int(_length * _number div {num_segments})")
        end = F.expr(f"int(_length * (_number + 1) div {num_segments})")
        return F.substring(column, start + shift + 1, end - start)

    indexed = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_number", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("_piece", extract_segment(right_col, F.lit(0)))
    )
    shifts_sql = ", ".join(
        f"({d}, {i}, {s})" for d, i, s in _enumerate_segment_shifts(max_distance)
    )
    probes = (
        left.selectExpr(
            "*", f"inline(array({shifts_sql})) AS (_growth, _number, _shift)"
        )
        .withColumn("_length", F.length(left_col) - F.col("_growth"))
        .filter(F.col("_length") >= 0)
        .withColumn("_piece", extract_segment(left_col, F.col("_shift")))
    )
    distance = F.levenshtein(left_col, right_col, max_distance).alias("distance")
    return (
        lookup_join(probes, indexed, [*on, "_length", "_number", "_piece"])
        .select(
            *left.columns, *(name for name in right.columns if name not in on), distance
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _enumerate_segment_shifts(max_distance: int) -> list[tuple[int, int, int]]:
    """List every (length difference, segment index, shift) to probe for an intact segment.

    Some intact segment n has at most n edits before it and ``max_distance - n`` after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    return [
        (length_diff, index, shift)
        for length_diff in offsets
        for index in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]

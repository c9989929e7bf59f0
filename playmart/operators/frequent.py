"""Find a column's heavy hitters in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import filter_not_null

# Merge sketches in two stages, so no single task has to merge one from every partition.
_MERGE_GROUPS = 512
# A frequent-items sketch that tracks m values has an error below this factor times rows / m.
_ERROR_FACTOR = 3.5


def find_heavy_hitters(
    rows: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values found in at least ``share`` of the non-null rows, with a count ``estimate``.

    Estimates are within ``error`` times the row count, so values down to ``share - 2 * error``
    may also be returned. Only sketches are shuffled, regardless of the column's cardinality.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    sketch_size = math.ceil(_ERROR_FACTOR / error)
    max_results = math.ceil(1 / (share - 2 * error))
    sketches = (
        filter_not_null(rows, column)
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {sketch_size})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {max_results})"
    )
    return (
        sketches.groupBy(F.lit("all").alias("scope"))
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select(F.inline("top"), "rows")
        .filter(F.col("count") >= F.col("rows") * (share - error))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )

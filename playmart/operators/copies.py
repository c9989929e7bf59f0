"""Detect duplicates among wide rows without holding every row in a hash table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.sets import unique_column_name
from playmart.operators.sizes import is_small
from playmart.storage.scratch import materialize


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return each duplicated row with its count of ``extra`` occurrences, using null-safe equality.

    Large inputs are prefiltered by row hash, so only rows that share a hash are compared in full.
    """
    candidates = rows
    if not is_small(rows):
        hash_col = unique_column_name(rows, "_hash")
        hashed = rows.withColumn(hash_col, F.xxhash64(*rows.columns))
        duplicate_hashes = materialize(
            hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
        )
        candidates = lookup_join(hashed, duplicate_hashes, hash_col, "semi")
    return (
        candidates.groupBy(*rows.columns)
        .agg((F.count("*") - 1).alias("extra"))
        .filter("extra > 0")
    )


def with_dedup_weight(rows: DataFrame) -> DataFrame:
    """Return the rows with a ``weight`` that sums to 1 within each group of duplicates.

    Summing the weight counts distinct rows. Unlike ``distinct``, this allows column pruning when
    scanning a large input.
    """
    if is_small(rows):
        return rows.distinct().withColumn("weight", F.lit(1))
    corrections = find_duplicate_rows(rows).select(
        *rows.columns, (-F.col("extra")).alias("weight")
    )
    return rows.withColumn("weight", F.lit(1)).unionByName(corrections)

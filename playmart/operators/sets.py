"""Filters and set operations on whole rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sizes import fits_broadcast, input_bytes
from playmart.storage.scratch import materialize


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, supports filter pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def unique_column_name(rows: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name based on ``name`` that none of the DataFrames uses."""
    existing_names = {
        column.lower() for df in (rows, *other_dfs) for column in df.columns
    }
    while name in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unseen(
    batch: DataFrame, history: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``history``, using null-safe equality.

    History is prefiltered by row hash at the scan, so only likely duplicates are shuffled. The
    filter uses all batch hashes if the batch can be broadcast, or else the hashes common to both
    sides if those can. The final check always compares full rows. It is an aggregation, so
    duplicates are combined map-side into one row per task before the shuffle.

    Args:
        carried: Columns of ``batch`` to exclude from comparison, keeping each one's minimum value.
    """
    columns = [name for name in batch.columns if name not in carried]
    history = history.select(*columns)
    row_hash = F.xxhash64(*columns)
    hashes = batch.select(row_hash.alias("_hash")).distinct()
    can_prefilter = fits_broadcast(batch)
    if not can_prefilter and input_bytes(history) > input_bytes(batch):
        hashes = materialize(hashes.intersect(history.select(row_hash).distinct()))
        can_prefilter = fits_broadcast(hashes)
    if can_prefilter:
        history = history.join(F.broadcast(hashes), row_hash == F.col("_hash"), "semi")
    return (
        batch.withColumn("_seen", F.lit(False))
        .unionByName(history.withColumn("_seen", F.lit(True)), allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            F.max("_seen").alias("_seen"),
            *(F.min(name).alias(name) for name in carried),
        )
        .filter(~F.col("_seen"))
        .drop("_seen")
    )


def split_new_and_possible_duplicates(
    batch: DataFrame, history: DataFrame, carried: Sequence[str] = ()
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``batch`` into rows known to be unique across both inputs and possible duplicates.

    A row with a unique hash cannot be a duplicate, so only hashes are shuffled. Returns
    ``(None, batch)`` if the batch is small or has too many duplicate hashes to broadcast. See
    ``unseen``, which deduplicates the remaining rows exactly, for the meaning of ``carried``.
    """
    if fits_broadcast(batch):
        return None, batch
    row_hash = F.xxhash64(*(name for name in batch.columns if name not in carried))
    duplicate_hashes = materialize(
        batch.select(row_hash.alias("_hash"), F.lit(True).alias("_in_batch"))
        .union(history.select(row_hash, F.lit(False)))
        .groupBy("_hash")
        .agg((F.max("_in_batch") & (F.count("*") > 1)).alias("_repeats"))
        .filter("_repeats")
        .select("_hash")
    )
    if not fits_broadcast(duplicate_hashes):
        return None, batch
    hashes = F.broadcast(duplicate_hashes)
    hash_matches = row_hash == F.col("_hash")
    return batch.join(hashes, hash_matches, "anti"), materialize(
        batch.join(hashes, hash_matches, "semi")
    )

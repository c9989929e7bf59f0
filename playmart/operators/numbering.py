"""Compute surrogate keys, lead values and ranks without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Rows per window partition when computing lead values, regardless of group boundaries.
ROWS_PER_BLOCK = 20_000

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_unique_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique, positive surrogate key unless the column already exists.

    Keys are not consecutive and need no shuffle. A recomputed task may assign different keys, so
    add them as the last step before writing.
    """
    if name in rows.columns:
        return rows
    return rows.select((F.monotonically_increasing_id() + 1).alias(name), "*")


def partition_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``rows`` without sorting; partitions overlap only at boundary values."""
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*order, "_origin").drop("_origin")


def sort_across_partitions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``rows``; partitions overlap only at boundary values.

    Unlike ``orderBy``, this lets rows with equal sort keys span multiple partitions.
    """
    return partition_by_range(rows, order).sortWithinPartitions(*order)


def with_dense_key(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    seed: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add a sequential key ``seed``, ``seed + step``, ... following ``order`` (arbitrary if empty).

    Rows are numbered within each partition, then offset by the total row count of the preceding
    partitions to give a global index.
    """
    if step == 0:
        raise ValueError("step must not be 0")
    ordered = sort_across_partitions(rows, order) if order else rows
    numbered = materialize(
        ordered.withColumn("_local", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_local", _ROW_BITS))
    row_count = F.col("count")
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum(row_count).over(Window.orderBy("_range")) - row_count).alias(
                "_before"
            ),
        )
    )
    global_index = F.col("_before") + F.col("_local") % (1 << _ROW_BITS)
    return numbered.join(F.broadcast(offsets), "_range").select(
        (global_index * step + seed).alias(name), *rows.columns
    )


def subtract_rows(rows: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Remove one matching row from ``rows`` per row of ``to_remove``, comparing shared columns.

    Unlike ``exceptAll``, this preserves other columns, such as an ID. Duplicates are numbered
    across partitions, so it scales to any number of them.
    """
    key = F.struct(*to_remove.columns).alias("_key")
    removal_counts = materialize(
        to_remove.groupBy(key).agg(F.count("*").alias("_quota"))
    )
    joined = materialize(
        lookup_join(rows.select("*", key), removal_counts, "_key", "left")
    )
    numbered = with_dense_key(joined.filter("_quota IS NOT NULL"), "_place", ["_key"])
    key_offsets = materialize(
        numbered.groupBy("_key").agg(F.min("_place").alias("_first"))
    )
    remaining = lookup_join(numbered, key_offsets, "_key").filter(
        "_place - _first >= _quota"
    )
    return (
        joined.filter("_quota IS NULL")
        .select(*rows.columns)
        .union(remaining.select(*rows.columns))
    )


def with_lead_columns(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    column: str,
    names: Sequence[str],
) -> DataFrame:
    """Add the lead values of ``column`` at offsets 1, 2, ... within each group, as ``names``.

    Equivalent to ``lead`` over a per-group window, but no group has to fit in one task. Rows are
    numbered globally and split into equal blocks, each padded with the first rows of the next.
    """
    own_block, first_block = (
        f"(_place - {offset}) div {ROWS_PER_BLOCK}" for offset in (0, len(names))
    )
    blocks = with_dense_key(rows, "_place", [group, *order], seed=0).withColumn(
        "_block", F.expr(f"explode(sequence({first_block}, {own_block}))")
    )
    window = Window.partitionBy("_block").orderBy("_place")

    def lead_in_group(offset: int) -> Column:
        same_group = F.lead(group, offset).over(window) == F.col(group)
        return F.when(same_group, F.lead(column, offset).over(window))

    return (
        blocks.withColumns(
            {name: lead_in_group(offset) for offset, name in enumerate(names, start=1)}
        )
        .filter(f"_block = {own_block}")
        .drop("_place", "_block")
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, ranked from 1 in a ``place`` column.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles at
    most ``places`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= places)

"""Partition, bucket and sort rows to match a table's declared layout before writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.numbering import sort_across_partitions
from playmart.operators.sizes import repartition_for_write, input_bytes, is_small
from playmart.session import get_shuffle_partitions
from playmart.tables import Table

# The column that writes are partitioned by, which also names the partition folders.
PARTITION_COLUMN = "part"

MIN_BUCKETS = 8
BYTES_PER_BUCKET = 256 * 1024 * 1024
# Below this average row count, small files cost more than the shuffle needed to combine them.
MIN_ROWS_PER_FILE = 1_000


def day_partition_value(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit("undated"))


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate buckets from input size, capped at shuffle partitions but at least ``MIN_BUCKETS``."""
    num_buckets = min(
        input_bytes(df) // BYTES_PER_BUCKET, get_shuffle_partitions(df.sparkSession)
    )
    return max(num_buckets, MIN_BUCKETS)


def bucket_id(table: Table, num_buckets: int) -> Column:
    """Compute the bucket id that Spark expects for a row of a bucketed table."""
    return F.pmod(F.hash(table.distributed_by), F.lit(num_buckets))


def apply_table_layout(
    table: Table,
    df: DataFrame,
    num_buckets: int | None,
    from_files: bool = False,
    is_range_partitioned: bool = False,
) -> DataFrame:
    """Repartition and sort ``df`` to match the table's layout and limit the output file count.

    A day or bucket too large for one task is split across several.

    Args:
        from_files: Whether ``df`` is a file scan, and so cheap to count. If tasks average enough
            rows per day to avoid small files, an unsorted table is written without a shuffle.
        is_range_partitioned: Whether ``df`` is already range-partitioned by the sort key.
    """
    partition_columns = [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []
    if table.distributed_by:
        bucketed = df.withColumn("_bucket", bucket_id(table, num_buckets))
        return repartition_for_write(bucketed, "_bucket").drop("_bucket")
    if is_range_partitioned:
        return df.sortWithinPartitions(*partition_columns, table.sort_key)
    if table.sort_key and partition_columns and is_small(df):
        # Partitioning by day is enough here, and sampling range bounds would compute df twice.
        return repartition_for_write(df, PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, table.sort_key
        )
    if table.sort_key:
        return sort_across_partitions(df, [*partition_columns, table.sort_key])
    if not table.split_by or (from_files and _meets_min_rows_per_file(df)):
        return df
    return repartition_for_write(df, PARTITION_COLUMN)


def _meets_min_rows_per_file(df: DataFrame) -> bool:
    if is_small(df):
        return False
    rows_per_file = (
        df.select(F.spark_partition_id().alias("task"), PARTITION_COLUMN)
        .groupBy("task", PARTITION_COLUMN)
        .count()
    )
    return (rows_per_file.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE

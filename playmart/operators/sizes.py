"""Size estimates from Spark plan statistics, and the join and partitioning choices based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.session import get_shuffle_partitions

# Input up to this size fits in one task regardless of key distribution, so skew can be ignored.
SMALL_INPUT_BYTES = 32 * 1024 * 1024
# Minimum compressed input that justifies a separate task, even for expensive per-row work.
_MIN_BYTES_PER_TASK = 192 * 1024
# Maximum input per sort task, since rows take about 20x their on-disk size in memory.
SORTED_SPLIT_BYTES = 48 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, which ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_small(rows: DataFrame) -> bool:
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_hash_tables(rows: DataFrame) -> bool:
    """Return whether an average shuffle partition of ``rows`` is within the broadcast threshold."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(
        rows
    ) * get_shuffle_partitions(rows.sparkSession)


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    A large scan already has enough partitions and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, input_bytes(rows) // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if 1 < num_tasks and rows.rdd.getNumPartitions() < num_tasks
        else rows
    )


def with_sortable_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose input splits are small enough to sort in memory."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    current_limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(current_limit, SORTED_SPLIT_BYTES)
    )
    return session


def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` before a write that is partitioned on it.

    Rebalancing splits a skewed value across many tasks. It would coalesce a small input into one
    task that writes every file, so small inputs are hash-partitioned across the cores instead.
    """
    if is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column
        )
    return rows.hint("rebalance", column)

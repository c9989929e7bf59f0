"""Filter a corpus by a key list of any size without shuffling its texts.

A single join would shuffle every text once the list is too large to broadcast. Instead, each key
records the block of the Parquet file its row came from, and large lists are joined in groups: one
range of blocks at a time, broadcasting only the keys in that range.
"""

from __future__ import annotations

from contextlib import suppress
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmart.operators.sets import union_all
from playmart.operators.sizes import fits_broadcast
from playmart.storage.scratch import materialize, create_temporary_folder

ROWS_PER_BLOCK = 100_000
KEYS_PER_LIST = 100_000
# A job holds the broadcasts for all its groups at the same time.
LISTS_PER_JOB = 8


def with_blocks(docs: DataFrame, name: str) -> DataFrame:
    """Add a block id that is stable across reads: ``file`` and ``stretch`` (index in the file).

    Input that is not read directly from Parquet files is materialized first.
    """

    def add_block_column(rows: DataFrame) -> DataFrame:
        metadata = rows.metadataColumn("_metadata")
        block_index = F.floor(metadata["row_index"] / ROWS_PER_BLOCK).alias("stretch")
        return rows.withColumn(
            name, F.struct(metadata["file_path"].alias("file"), block_index)
        )

    if _is_plain_scan(docs):
        with suppress(AnalysisException):
            return add_block_column(docs)
    return add_block_column(materialize(docs))


def filter_by_block_keys(
    rows: DataFrame, block_column: str, key: str, block_keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join to ``block_keys``, a materialized DataFrame of ``block`` and ``key``.

    Each key in ``block_keys`` must appear exactly once for every block that contains it. If the
    groups span multiple jobs, each job's output is written before the next starts.
    """

    def broadcast_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(F.broadcast(keys.select(F.col("key").alias(key))), key, how)

    if fits_broadcast(block_keys):
        return broadcast_join(rows, block_keys)
    # Sort by block so each group reads only its own range of the key list.
    sorted_keys = materialize(block_keys.orderBy("block.file", "block.stretch"))
    block_ranges = list(pairwise([None, *_find_group_boundaries(block_keys), None]))
    jobs = (
        union_all(
            broadcast_join(
                rows.filter(_in_block_range(block_column, *bounds)),
                sorted_keys.filter(_in_block_range("block", *bounds)),
            )
            for bounds in block_ranges[offset : offset + LISTS_PER_JOB]
        )
        for offset in range(0, len(block_ranges), LISTS_PER_JOB)
    )
    if len(block_ranges) <= LISTS_PER_JOB:
        return next(jobs)
    folder = create_temporary_folder(rows.sparkSession)
    for job in jobs:
        job.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(job.schema).parquet(folder)


def _is_plain_scan(rows: DataFrame) -> bool:
    """Check whether ``rows`` is one file scan with only deterministic projections and filters."""
    node = rows._jdf.queryExecution().analyzed()
    while node.deterministic() and node.nodeName() in (
        "Project",
        "Filter",
        "SubqueryAlias",
    ):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def _find_group_boundaries(block_keys: DataFrame) -> list[Row]:
    """Return the blocks that start a new group because ``KEYS_PER_LIST`` would be exceeded."""
    boundaries, n_keys = [], 0
    for block, count in block_keys.groupBy("block").count().orderBy("block").collect():
        if n_keys and n_keys + count > KEYS_PER_LIST:
            boundaries.append(block)
            n_keys = 0
        n_keys += count
    return boundaries


def _in_block_range(block_column: str, start: Row | None, end: Row | None) -> Column:
    """Build a predicate for blocks in ``[start, end)``. File-only terms enable file pruning."""
    file = F.col(block_column)["file"]
    block_index = F.col(block_column)["stretch"]
    predicate = F.lit(True)
    if start is not None:
        predicate &= (file >= start.file) & (
            (file > start.file) | (block_index >= start.stretch)
        )
    if end is not None:
        predicate &= (file <= end.file) & (
            (file < end.file) | (block_index < end.stretch)
        )
    return predicate

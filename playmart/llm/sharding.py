"""Bin-pack documents into shards using best-fit decreasing, keeping each group in one shard.

Groups of equal size are interchangeable, so the packer only needs a histogram of group sizes. For a
total size T there are fewer than sqrt(2T) distinct sizes, regardless of the number of groups. Spark
computes group sizes and ranks, then joins each rank to its assigned shard. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.best_fit import best_fit_decreasing, compute_balanced_capacity
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_dense_key
from playmart.storage.scratch import materialize

# Storage overhead per document, in addition to its text.
OVERHEAD_BYTES = 16

_RANKS_PER_BLOCK = 128


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: Column | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus ``OVERHEAD_BYTES``; null text counts as empty.
    Slots are zero-based within each shard and contiguous for each group. Groups of equal size are
    ordered by digest, so assignment is deterministic. Duplicate rows and null ids each get a slot.
    An oversized group or text gets its own shard. Other columns are ignored, and empty input yields
    empty output.

    Args:
        capacity: Maximum bytes per shard; packing aims to minimize the shard count.
        shards: Number of equal-capacity shards, as an alternative to ``capacity``. Remaining small
            groups that do not fit go to the least-loaded shard. A shard is empty only if there are
            too few groups.
        group_by: Rows with equal values, including nulls, share a shard. Defaults to the text.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, above 0")
    text = corpus.text_or_empty()
    group_key = text if group_by is None else F.to_json(F.array(group_by))
    doc_metadata = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text).cast("long") + OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(group_key, 256)).alias("digest"),
        )
    )
    groups = materialize(
        doc_metadata.groupBy("digest").agg(F.sum("size").alias("bytes"))
    )
    ranked = with_dense_key(groups, "rank", [F.desc("bytes"), "digest"], seed=0)
    assignments = materialize(
        ranked.withColumn("block", F.expr(f"rank div {_RANKS_PER_BLOCK}"))
        .join(_pack_groups(groups, capacity, shards), "block")
        .filter("rank BETWEEN first_rank AND last_rank")
        .select("digest", "rank", "shard")
    )
    return _with_slots(
        materialize(lookup_join(doc_metadata, assignments, "digest").drop("digest"))
    )


def _pack_groups(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Map ``[first_rank, last_rank]`` ranges to a ``shard``, with one row per ``block`` spanned."""
    size_counts = (
        groups.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    sizes, counts = (column.to_numpy() for column in size_counts.columns)

    def iter_histogram() -> Iterator[tuple[int, int]]:
        return zip(map(int, sizes), map(int, counts))

    capacity = capacity or compute_balanced_capacity(
        iter_histogram(), int(sizes @ counts), shards
    )
    steps = chain.from_iterable(best_fit_decreasing(iter_histogram(), capacity, shards))
    shard_ids, n_groups = np.fromiter(steps, np.int64).reshape(-1, 2).T
    ends = n_groups.cumsum()
    ranges = {
        "shard": shard_ids.astype(np.int32),
        "first_rank": ends - n_groups,
        "last_rank": ends - 1,
    }
    blocks_sql = (
        f"sequence(first_rank div {_RANKS_PER_BLOCK}, last_rank div {_RANKS_PER_BLOCK})"
    )
    assignments = groups.sparkSession.createDataFrame(pa.table(ranges))
    return materialize(assignments.withColumn("block", F.explode(F.expr(blocks_sql))))


def _with_slots(df: DataFrame) -> DataFrame:
    numbered = with_dense_key(
        df, "place", ["shard", "rank", "doc_id", "size", "text_crc32"]
    )
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min("place").alias("first"))
    )
    slot = (F.col("place") - F.col("first")).alias("slot")
    return lookup_join(numbered, shard_offsets, "shard", counted_in=df).select(
        "doc_id", "size", "text_crc32", "shard", slot
    )

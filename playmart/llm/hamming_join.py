"""Exact, scalable clustering of 64-bit fingerprints by Hamming distance.

Two similar fingerprints must match on some blocks of bits, so each fingerprint is assigned to one
bucket per combination of blocks. Spark sorts the entries by bucket and Gray rank, and the result is
indexed in two tiers so that no task has to hold an entire bucket, however skewed:

1. Each task indexes one sorted slice at a time and links the similar fingerprints within it.
2. A bucket that spans several slices produces one segment per slice. The segments' common bits
   form the leaves of an upper index, and only segment pairs that it cannot prune are compared.

Distance prunes little in a dense cluster of near-duplicates, but the first tier connects most of
the cluster. Skewed buckets are therefore re-sorted to make each large component contiguous, so its
segments are only compared with segments containing other components. Tasks emit a spanning forest
rather than every pair in a cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.gray_index import ALL_BITS, UnionFind, GrayIndex, shared_bits
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions
from playmart.storage.scratch import materialize

# More blocks must match once the average bucket would exceed this size. Does not affect results.
BUCKET_SIZE = 1_024
SLICE_SIZE = 10_000
# Buckets larger than this many slices are worth re-sorting. Does not affect results.
SKEW_THRESHOLD_SLICES = 4
LINKS_PER_TASK = 2_000_000

_EDGE_SCHEMA = "low long, high long"
_SEGMENT_SCHEMA = (
    "bucket long, head long, rank long, mask long, pattern long,"
    " members array<long>, labels array<long>"
)


def hamming_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each linked ``fingerprint`` to its ``component``, the smallest connected fingerprint.

    ``fingerprints`` must be materialized and have a distinct, non-null ``fingerprint`` column.
    Isolated fingerprints and the smallest fingerprint of each component are omitted.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    edges, segments = _index_slices(
        _build_sorted_entries(fingerprints, max_distance), max_distance
    )
    skewed_buckets = _find_skewed_buckets(segments)
    if not skewed_buckets.isEmpty():
        components = _find_components(edges)
        skewed, non_skewed = (
            lookup_join(segments, skewed_buckets, "bucket", how)
            for how in ("semi", "anti")
        )
        edges, segments = _index_slices(
            _sort_by_component(skewed, components), max_distance
        )
        edges, segments = edges.union(components), segments.unionByName(non_skewed)
    return _find_components(
        materialize(edges.union(_find_cross_segment_edges(segments, max_distance)))
    )


def gray_rank(code: Column) -> Column:
    """Return a 64-bit pattern's rank in the reflected Gray code, offset to sort as a bigint."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return bucketing masks sized for ``count`` fingerprints.

    Any two fingerprints within ``max_distance`` are equal under at least one mask.
    """
    target_bits = math.log2(max(count / BUCKET_SIZE, 1))
    blocks_per_mask = max(1, math.ceil(target_bits * max_distance / (64 - target_bits)))
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        2 ** (64 * (n + 1) // num_blocks) - 2 ** (64 * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_sorted_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode fingerprints into sorted buckets, using each as its own initial component ``label``."""
    fingerprint = F.col("fingerprint")
    buckets = [
        F.xxhash64(F.lit(mask_index), fingerprint.bitwiseAND(F.lit(mask).cast("long")))
        for mask_index, mask in enumerate(
            bucket_masks(fingerprints.count(), max_distance)
        )
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    return _sort_by_gray_rank(entries).withColumn("label", fingerprint)


def _sort_by_component(segments: DataFrame, components: DataFrame) -> DataFrame:
    """Label segment entries by component and sort them so that large components are contiguous."""
    label = F.col("component").alias("label")
    sizes = components.groupBy(label).count().filter(F.col("count") >= SLICE_SIZE)
    large_components = materialize(sizes.select("label", F.col("label").alias("crowd")))
    entries = materialize(
        segments.select("bucket", F.explode("members").alias("fingerprint"))
        .join(components, "fingerprint", "left")
        .select(
            "bucket",
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("label"),
        )
    )
    tagged_entries = lookup_join(entries, large_components, "label", "left")
    return _sort_by_gray_rank(tagged_entries, F.asc_nulls_last("crowd"))


def _sort_by_gray_rank(entries: DataFrame, *secondary_keys: Column) -> DataFrame:
    sort_keys = ["bucket", *secondary_keys, "rank"]
    ranked = entries.withColumn("rank", gray_rank(F.col("fingerprint")))
    return ranked.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _index_slices(entries: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Return the internal edges and boundary segments of each slice of the sorted ``entries``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SLICE_SIZE):
                part = batch.slice(offset, SLICE_SIZE)
                fingerprints, buckets, labels = _to_numpy_arrays(
                    part, "fingerprint", "bucket", "label"
                )
                merged_labels = _merge_labels(
                    fingerprints, buckets, labels, max_distance
                )
                tables = [
                    _build_merge_edges(labels, merged_labels),
                    _get_boundary_segments(part, merged_labels),
                ]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    indexed = materialize(
        entries.mapInArrow(index_partition, f"{_EDGE_SCHEMA}, {_SEGMENT_SCHEMA}")
    )
    return indexed.filter("head IS NULL").select("low", "high"), indexed.filter(
        "head IS NOT NULL"
    )


def _to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _merge_labels(
    fingerprints: np.ndarray,
    buckets: np.ndarray,
    labels: np.ndarray,
    max_distance: int,
    across: bool = False,
) -> np.ndarray:
    """Merge ``labels`` so that fingerprints connected by the index share one label."""
    index = GrayIndex(fingerprints.view(np.uint64), buckets)
    return labels[index.groups(max_distance, UnionFind.of(labels), across).roots]


def _build_merge_edges(labels: np.ndarray, merged_labels: np.ndarray) -> pa.Table:
    """Return one edge between each replaced label and the label it was merged into."""
    changed = labels != merged_labels
    replaced_labels, first_indices = np.unique(labels[changed], return_index=True)
    return pa.table(
        {"low": merged_labels[changed][first_indices], "high": replaced_labels}
    )


def _get_boundary_segments(part: pa.RecordBatch, labels: np.ndarray) -> pa.Table:
    """Return segments for the slice's first and last buckets, which may span other slices."""
    fingerprints, ranks, buckets = _to_numpy_arrays(
        part, "fingerprint", "rank", "bucket"
    )
    is_boundary = (buckets == buckets[0]) | (buckets == buckets[-1])
    fingerprints = fingerprints[is_boundary]
    ranks = ranks[is_boundary]
    buckets = buckets[is_boundary]
    starts = np.unique(buckets, return_index=True)[1]
    masks, patterns = shared_bits(ALL_BITS, fingerprints.view(np.uint64), starts)
    offsets = np.append(starts, len(fingerprints)).astype(np.int32)
    return pa.table(
        {
            "bucket": buckets[starts],
            "head": fingerprints[starts],
            "rank": ranks[starts],
            "mask": masks.view(np.int64),
            "pattern": patterns.view(np.int64),
            "members": pa.ListArray.from_arrays(offsets, fingerprints),
            "labels": pa.ListArray.from_arrays(offsets, labels[is_boundary]),
        }
    )


def _find_skewed_buckets(segments: DataFrame) -> DataFrame:
    sizes = segments.groupBy("bucket").agg(F.sum(F.size("members")).alias("size"))
    return materialize(
        sizes.filter(F.col("size") > SKEW_THRESHOLD_SLICES * SLICE_SIZE).select(
            "bucket"
        )
    )


def _segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return segment pairs that may add an edge, identified by their heads (``head``, ``other``)."""

    def find_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, leaves in zip(batch["bucket"].to_numpy(), batch["leaves"]):
                is_mixed, labels, _, heads, masks, patterns = map(
                    np.asarray, leaves.values.flatten()
                )
                components = UnionFind.of(labels)
                components.roots[is_mixed] = np.flatnonzero(is_mixed)
                upper_index = GrayIndex(
                    patterns.view(np.uint64), masks=masks.view(np.uint64)
                )
                for a, b in upper_index.close_pairs(max_distance, components):
                    yield pa.record_batch(
                        {
                            "bucket": np.full(len(a), bucket),
                            "head": heads[a],
                            "other": heads[b],
                        }
                    )

    # Sort mixed-label segments last so that they never become the root of single-label segments.
    is_mixed = F.array_min("labels") < F.array_max("labels")
    label = F.when(is_mixed, 0).otherwise(F.col("labels")[0]).alias("label")
    leaf = F.struct(is_mixed.alias("mixed"), label, "rank", "head", "mask", "pattern")
    return materialize(
        segments.groupBy("bucket")
        .agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
        .filter(F.size("leaves") > 1)
        .mapInArrow(find_candidate_pairs, "bucket long, head long, other long")
    )


def _find_cross_segment_edges(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return the edges between segments of the same bucket."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split_index, *arrays in zip(
                batch["cut"].to_numpy(), batch["members"], batch["labels"]
            ):
                fingerprints, labels = (array.values.to_numpy() for array in arrays)
                sides = np.arange(len(fingerprints)) >= split_index
                merged_labels = _merge_labels(
                    fingerprints, sides, labels, max_distance, across=True
                )
                yield from _build_merge_edges(labels, merged_labels).to_batches()

    pairs = _segment_pairs(segments, max_distance)
    members = segments.select("bucket", "head", "members", "labels")
    return (
        pairs.join(members, ["bucket", "head"])
        .join(
            members.toDF("bucket", "other", "others", "other_labels"),
            ["bucket", "other"],
        )
        .select(
            F.size("members").alias("cut"),
            F.concat("members", "others").alias("members"),
            F.concat("labels", "other_labels").alias("labels"),
        )
        .repartition(
            max(1, min(pairs.count(), get_shuffle_partitions(segments.sparkSession)))
        )
        .mapInArrow(find_edges, _EDGE_SCHEMA)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(_contract_to_stars(edges)).toDF(
        "fingerprint", "component"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each bounded range partition of edges to star graphs to reduce global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            fingerprints, endpoints = np.unique(
                np.hstack(edge_arrays), return_inverse=True
            )
            forest = UnionFind(len(fingerprints))
            forest.connect(*endpoints.reshape(2, -1))
            nodes, roots = forest.links()
            yield pa.record_batch(
                {"low": fingerprints[roots], "high": fingerprints[nodes]}
            )

    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    return edges.repartitionByRange(num_partitions, "low", "high").mapInArrow(
        contract_partition, _EDGE_SCHEMA
    )

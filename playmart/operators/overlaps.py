"""Exact Jaccard similarity between sets, given as distinct rows of ``set_id`` and ``item``.

A self-join on ``item`` is quadratic in the highest item frequency. Both operators order items by
frequency and generate candidate pairs from the rarer ones, so frequent items are excluded from the
self-join and counted separately. No qualifying pair is missed, and no set is ever collected into
a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_n_per_group, with_dense_key
from playmart.session import get_shuffle_partitions
from playmart.storage.scratch import materialize

# Sets that share an item are joined in tiles of about this size, which can run in separate tasks.
TILE_SIZE = 256
# Number of most frequent items encoded in each set's bigint bitmask.
MASKED_ITEMS = 63

# Require one additional prefix match per this many items in a set.
_ITEMS_PER_EXTRA_PREFIX_MATCH = 8
# Floating-point tolerance, so a product like 0.7 * 10 is not rounded up past its exact value.
_EPSILON = 1e-9


def find_nearest_sets(members: DataFrame, min_shared: int, places: int) -> DataFrame:
    """Find each set's nearest neighbours among those sharing at least ``min_shared`` items.

    Returns ``set_id``, ``place``, ``other_id``, ``shared`` and ``jaccard``; ties go to the lowest
    ``other_id``. The most frequent items are counted by intersecting bitmasks, and sets are joined
    only on the rest. Pairs that share only masked items come from ``_top_candidates_by_bitmask``.
    """
    with_bits = _with_mask_bits(materialize(members))
    sets = (
        with_bits.groupBy("set_id")
        .agg(
            F.count("*").alias("size"), F.expr("coalesce(bit_or(bit), 0)").alias("mask")
        )
        .filter(F.col("size") >= min_shared)
    )
    # Pairs dominate the row count, so use compact surrogate keys that preserve the ID order.
    sets = materialize(with_dense_key(sets, "number", ["set_id"]))
    entries = materialize(
        lookup_join(with_bits.filter("frequency > 1"), sets, "set_id")
        .withColumn("set_id", F.col("number"))
        .drop("number")
    )
    unmasked = entries.filter("bit IS NULL")
    symmetric_pairs = (
        _meetings(unmasked, unmasked, ["size", "mask"])
        .filter("set_id < other_id")
        .withColumn("masked", F.expr("bit_count(mask & other_mask)"))
        .groupBy("set_id", "other_id", F.expr("size + other_size AS sizes"), "masked")
        .agg(F.expr("masked + count(*) AS shared"))
        .filter(F.col("shared") >= min_shared)
        .withColumn("jaccard", _jaccard())
        .selectExpr(
            "stack(2, set_id, other_id, other_id, set_id) AS (a, b)",
            "shared",
            "jaccard",
        )
    )
    similarity_order = [F.desc("jaccard"), "b"]
    candidates = (
        top_n_per_group(symmetric_pairs, ["a"], similarity_order, places)
        .drop("place")
        .unionByName(_top_candidates_by_bitmask(entries, min_shared, places))
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard"))
    )
    ranked = materialize(top_n_per_group(candidates, ["a"], similarity_order, places))
    with_ids = ranked
    for key, name in (("a", "set_id"), ("b", "other_id")):
        id_lookup = sets.select("number", "set_id").toDF(key, name)
        with_ids = lookup_join(with_ids, id_lookup, key, counted_in=ranked)
    return with_ids.select("set_id", "place", "other_id", "shared", "jaccard")


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items each and Jaccard >= ``threshold``.

    Returns ``set_id``, a greater ``other_id``, ``shared`` and ``jaccard``. Qualifying pairs must
    have enough matches in their prefixes (rarest items), so only those candidates are compared in
    full. See Xiao et al., WWW 2008, and Wang, Li and Feng, SIGMOD 2012, on prefix filtering.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members)
    ranked = materialize(
        _rank_items_by_frequency(members).filter(F.col("size") >= min_size)
    )

    def get_min_overlap(fraction: float) -> Column:
        return F.ceil(F.col("size") * fraction - _EPSILON)

    # The smaller set in a pair must share a higher fraction of its items than the larger set.
    overlap_if_larger = get_min_overlap(threshold)
    overlap_if_smaller = get_min_overlap(2 * threshold / (1 + threshold))
    min_matches = F.least(
        F.floor(F.col("size") / _ITEMS_PER_EXTRA_PREFIX_MATCH) + 1, overlap_if_smaller
    )
    entries = ranked.filter(F.col("frequency") > 1).withColumn("meetings", min_matches)

    def select_prefix(min_overlap: Column) -> DataFrame:
        return entries.filter(
            F.col("rarer") < F.col("size") - min_overlap + F.col("meetings")
        )

    candidates = materialize(
        _meetings(
            select_prefix(overlap_if_smaller),
            select_prefix(overlap_if_larger),
            ["size"],
        )
        .filter("size < other_size OR (size = other_size AND set_id < other_id)")
        .filter(F.col("size") >= F.col("other_size") * threshold - _EPSILON)
        .groupBy(
            "set_id",
            "other_id",
            "size",
            F.expr("size + other_size AS sizes"),
            "meetings",
        )
        .count()
        .filter(F.col("count") >= F.col("meetings"))
        .select("set_id", "other_id", "size", "sizes")
    )
    other_members = members.withColumnRenamed("set_id", "other_id")
    return (
        _join_candidate_items(candidates, members)
        .join(other_members, ["other_id", "item"])
        .groupBy("set_id", "other_id", "sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("set_id", "other_id").alias("set_id"),
            F.greatest("set_id", "other_id").alias("other_id"),
            "shared",
            _jaccard(),
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _jaccard() -> Column:
    return (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("jaccard")


def _top_candidates_by_bitmask(
    entries: DataFrame, min_shared: int, places: int
) -> DataFrame:
    """Return candidates ``b`` for each set ``a``, including its top matches on masked items alone.

    Given the rarest item such a pair shares, its score depends only on the set sizes and on which
    more frequent items each set contains. Sets that agree on these form an equivalence class, so
    classes are joined instead of sets. Only the smallest few sets per item and mask can be top
    matches. A pair is undercounted when joined on a more frequent item, so take its maximum count.
    """
    masked = (
        entries.filter("bit IS NOT NULL")
        .withColumn("mask", F.expr("mask & (bit | (bit - 1))"))
        .filter(F.bit_count("mask") >= min_shared)
        .select("item", "mask", "size", "set_id")
    )
    # Keep one extra candidate to allow for a self-match.
    smallest_sets = materialize(
        top_n_per_group(masked, ["item", "mask"], ["size", "set_id"], places + 1)
    )
    # Safe to broadcast: at most MASKED_ITEMS rows.
    frequencies = F.broadcast(
        smallest_sets.groupBy("item").agg(F.count("*").alias("frequency"))
    )
    class_keys = ["item", "mask", "size"]
    classes = masked.select(*class_keys).distinct().join(frequencies, "item")
    scored = (
        _meetings(classes, smallest_sets.join(frequencies, "item"), ["size", "mask"])
        .withColumn("shared", F.expr("bigint(bit_count(mask & other_mask))"))
        .filter(F.col("shared") >= min_shared)
        .withColumn("sizes", F.expr("size + other_size"))
        .select(*class_keys, "other_id", "shared", _jaccard())
    )
    top_matches = materialize(
        top_n_per_group(scored, class_keys, [F.desc("jaccard"), "other_id"], places + 1)
    )
    return (
        lookup_join(masked, top_matches, class_keys)
        .filter("set_id != other_id")
        .selectExpr("set_id AS a", "other_id AS b", "shared", "jaccard")
    )


def _with_mask_bits(members: DataFrame) -> DataFrame:
    """Add item ``frequency`` and a mask ``bit`` for the top items, with 1 for the most frequent."""
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    frequency_order = [F.desc("frequency"), "item"]
    rank = F.row_number().over(Window.orderBy(*frequency_order))
    bits = (
        frequencies.orderBy(*frequency_order)
        .limit(MASKED_ITEMS)
        .select(
            "item", F.call_function("shiftleft", F.expr("1L"), rank - 1).alias("bit")
        )
    )
    with_frequency = lookup_join(members, frequencies, "item")
    return materialize(with_frequency.join(F.broadcast(bits), "item", "left"))


def _rank_items_by_frequency(members: DataFrame) -> DataFrame:
    """Add item ``frequency``, set ``size`` and the count of ``rarer`` items in the same set.

    The window runs over a set's distinct frequencies, which stay few even for large sets.
    Items with equal frequency get the same count, which can only add candidates.
    """
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    with_frequency = materialize(lookup_join(members, frequencies, "item"))
    set_window = Window.partitionBy("set_id")
    frequency_ranks = (
        with_frequency.groupBy("set_id", "frequency")
        .count()
        .select(
            "set_id",
            "frequency",
            F.sum("count").over(set_window).alias("size"),
            (
                F.sum("count").over(set_window.orderBy("frequency")) - F.col("count")
            ).alias("rarer"),
        )
    )
    return lookup_join(with_frequency, frequency_ranks, ["set_id", "frequency"])


def _join_candidate_items(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Join each candidate pair to every item of its ``set_id``.

    A set fans out to its size times its candidate count, so its items are split into enough tiles
    that each produces about as many rows as a tile in ``_meetings``.
    """
    num_tiles = F.least(F.ceil(F.sum("size") / TILE_SIZE**2), F.max("size")).alias(
        "tiles"
    )
    tile_counts = materialize(candidates.groupBy("set_id").agg(num_tiles))
    items = lookup_join(members, tile_counts, "set_id").selectExpr(
        "set_id", "item", "pmod(xxhash64(item), tiles) AS tile"
    )
    pairs = lookup_join(candidates, tile_counts, "set_id").selectExpr(
        "set_id", "other_id", "sizes", "explode(sequence(0, tiles - 1)) AS tile"
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    return items.repartition(num_partitions, "set_id", "tile").join(
        pairs, ["set_id", "tile"]
    )


def _meetings(left: DataFrame, right: DataFrame, carried: list[str]) -> DataFrame:
    """Join on ``item``, adding ``other_id`` and the ``carried`` columns prefixed with ``other_``.

    Each item's right rows are hashed into tiles and its left rows are replicated to every tile.
    The join fans out, so the partition count is explicit; sizing by input would give far too few.
    """
    num_tiles = F.ceil(F.col("frequency") / TILE_SIZE)
    replicated_left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tiled_right = right.select(
        "item",
        F.pmod(F.xxhash64("set_id"), num_tiles).alias("tile"),
        F.col("set_id").alias("other_id"),
        *(F.col(name).alias(f"other_{name}") for name in carried),
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return replicated_left.repartition(num_partitions, "item", "tile").join(
        tiled_right, ["item", "tile"]
    )

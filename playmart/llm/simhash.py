"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.hamming_join import hamming_components
from playmart.llm.row_lists import filter_by_block_keys, with_blocks
from playmart.operators.joins import lookup_join
from playmart.operators.sets import unique_column_name
from playmart.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASHES_PER_STEP = 32_768


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    each group is a connected component. Its ``component_id`` is the minimum ``doc_id``, which is
    null only if all its ids are null. Null and empty texts have fingerprint 0 and are linked like
    any other; long texts are not truncated. Duplicate rows are preserved, and a shared id does not
    link documents. Other columns are ignored, and empty input yields empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return lookup_join(
        fingerprints,
        _group_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The canonical row has the lowest ``doc_id``, with nulls last. Ties are broken by text hash and
    then by the remaining columns, so the result is deterministic. Texts are scanned twice, and are
    shuffled only when a canonical row has duplicates with the same id and text; see ``row_lists``.
    """
    block_column = unique_column_name(docs, "block")
    key_column = unique_column_name(docs, "key")
    docs = with_blocks(docs, block_column)
    fingerprints = _compute_fingerprints(
        docs, shingle_words, F.col(block_column).alias("block")
    )
    row_key = _row_key(F.col("text_hash"))
    members = materialize(
        lookup_join(
            fingerprints, _group_fingerprints(fingerprints, max_distance), "fingerprint"
        )
        .groupBy(
            F.to_json(row_key).alias("key"),
            (row_key == F.col("first")).alias("stays"),
            "block",
        )
        .count()
    )
    canonical_counts = (
        members.filter("stays").groupBy("key").agg(F.sum("count").alias("count"))
    )
    duplicate_keys = materialize(canonical_counts.filter("count > 1").select("key"))
    # If a canonical row's key is duplicated, remove all rows with that key and add one back.
    canonical_duplicates = lookup_join(members, duplicate_keys, "key")
    keys_to_drop = materialize(members.filter("NOT stays").union(canonical_duplicates))

    keyed = docs.withColumn(
        key_column, F.to_json(_row_key(F.xxhash64(corpus.text_or_empty())))
    )
    filtered = filter_by_block_keys(
        keyed, block_column, key_column, keys_to_drop, "anti"
    ).drop(block_column, key_column)
    if duplicate_keys.isEmpty():
        return filtered
    deduplicated = (
        filter_by_block_keys(
            keyed, block_column, key_column, materialize(canonical_duplicates), "semi"
        )
        .select(F.col(key_column).alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return filtered.union(deduplicated.select("row.*").drop(block_column, key_column))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[offset : offset + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    corpus.limit_arrow_batch_size(docs.sparkSession)
    text = corpus.text_or_empty()
    texts = corpus.repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), "text", *extra_columns)
    )
    hashes = {
        "text_hash": F.xxhash64(text),
        "fingerprint": fingerprint_udf(text.cast("binary")),
    }
    return materialize(texts.withColumns(hashes).drop("text"))


def _row_key(text_hash: Column) -> Column:
    """Build a row key from ``doc_id`` and the text hash that sorts null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("doc_id"), text_hash.alias("hash")
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to its group's ``first`` key and ``group_size``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_row_key(F.col("text_hash"))).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    components = hamming_components(distinct.select("fingerprint"), max_distance)
    members = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    groups = materialize(
        members.groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("copies").alias("group_size"))
        .filter("group_size > 1")
    )
    grouped = lookup_join(
        members.select("fingerprint", "component"), groups, "component"
    )
    return materialize(grouped.drop("component"))

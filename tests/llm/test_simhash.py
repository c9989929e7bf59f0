"""Tests that SimHash fingerprints and clusters match a brute-force pairwise reference."""

import re
from functools import reduce
from operator import xor
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import hamming_join, queries, row_lists
from playmart.llm.corpus import read_table
from playmart.llm.gray_index import GrayIndex
from playmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from playmart.storage.scratch import materialize
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    collect_retained_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.samples import make_df

ROWS = [
    *EDGE_CASE_ROWS,
    (8, LONG_TEXT + " more"),
    (8, LONG_TEXT + " more"),
    (None, LONG_TEXT[9:]),
]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Return the member indices of each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return [np.flatnonzero(labels == label).tolist() for label in labels]


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for (doc_id, _), value, component in zip(
        rows, fingerprints, find_connected_components(fingerprints)
    ):
        ids = [rows[n][0] for n in component if rows[n][0] is not None]
        yield doc_id, value, min(ids, default=None), len(component)


def make_skewed_fingerprints():
    """Generate singletons, a long chain, and a multi-component dense region sharing most bits."""
    rng = Random(0)

    def flip_bits(value, num_bits, positions):
        return reduce(xor, (1 << bit for bit in rng.sample(positions, num_bits)), value)

    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 4, range(64)))
    values += [
        flip_bits(values[0], rng.randint(1, 8), range(30, 64)) for _ in range(300)
    ]
    return sorted({value - 2**63 for value in values})


def test_report_matches_brute_force(spark, sample_folder):
    rows = read_table_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (n, f"{value:016x}", *cluster)
        for n, value, *cluster in brute_force_clusters(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_folder).collect(), expected)


def test_edge_case_rows_match_brute_force(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_corpus(spark, ROWS))
    ).collect()
    assert_same_rows(
        [(n, value % 2**64, *cluster) for n, value, *cluster in actual],
        brute_force_clusters(ROWS),
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_cluster_with_many_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(row_lists, "ROWS_PER_BLOCK", 7)
    monkeypatch.setattr(row_lists, "KEYS_PER_LIST", 5)
    docs_df = with_conflicting_columns(make_corpus(spark, ROWS + [(4, "One")] * 200))
    retained_ids = [
        doc_id
        for doc_id, _ in collect_retained_rows(drop_near_duplicates(docs_df), docs_df)
    ]
    assert_same_rows(zip(retained_ids), zip([None, -(2**63), 1, 4, 5, 6, 8, 2**63 - 1]))


def test_deduplication_does_not_shuffle_text_with_many_key_lists(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(row_lists, "ROWS_PER_BLOCK", 30)
    monkeypatch.setattr(row_lists, "KEYS_PER_LIST", 3)
    docs_df = read_table(spark, sample_folder, "documents")
    deduped_df = drop_near_duplicates(docs_df)
    assert not re.search(r"\bExchange|Python", physical_plan(deduped_df))
    files_with_text = [
        path
        for path in deduped_df.inputFiles()
        if "text" in spark.read.parquet(path).columns
    ]
    assert (
        "LeftAnti" in physical_plan(deduped_df)
        and files_with_text == docs_df.inputFiles()
    )
    canonical_ids_df = find_near_duplicate_groups(docs_df).selectExpr(
        "component_id AS doc_id"
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs_df.join(canonical_ids_df, "doc_id", "semi")
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df.union(docs_df).repartition(3))
    ) == collect_sorted_rows(deduped_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("lists_per_job", [2, 8])
def test_large_key_list_is_joined_per_file_group(
    spark, tmp_path, monkeypatch, lists_per_job
):
    monkeypatch.setattr(row_lists, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(row_lists, "KEYS_PER_LIST", 10)
    monkeypatch.setattr(row_lists, "LISTS_PER_JOB", lists_per_job)
    input_dir = str(tmp_path / "two words")
    spark.range(120, numPartitions=4).toDF("key").write.parquet(input_dir)
    df = row_lists.with_blocks(spark.read.parquet(input_dir), "block")
    excluded_df = materialize(df.filter("key % 2 = 0 AND key BETWEEN 10 AND 89"))
    filtered_df = row_lists.filter_by_block_keys(
        df, "block", "key", excluded_df, "anti"
    )
    plan = physical_plan(filtered_df)
    assert not re.search(r"\bExchange|Python", plan)
    assert plan.count("Join type: LeftAnti") == (4 if lists_per_job == 8 else 0)
    assert_same_rows(
        filtered_df.select("key").collect(),
        zip(set(range(120)) - set(range(10, 90, 2))),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("max_distance", "bucket_size"), [(4, 1024), (3, 0.001)])
def test_splitting_buckets_across_slices_preserves_components(
    spark, monkeypatch, max_distance, bucket_size
):
    monkeypatch.setattr(hamming_join, "SLICE_SIZE", 16)
    monkeypatch.setattr(hamming_join, "LINKS_PER_TASK", 500)
    monkeypatch.setattr(hamming_join, "BUCKET_SIZE", bucket_size)
    values = make_skewed_fingerprints()
    fingerprints_df = materialize(make_df(spark, zip(values), fingerprint="bigint"))
    component_mins = [
        values[component[0]]
        for component in find_connected_components(values, max_distance)
    ]
    expected = [pair for pair in zip(values, component_mins) if pair[0] != pair[1]]
    assert_same_rows(
        hamming_join.hamming_components(fingerprints_df, max_distance).collect(),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_dense_cluster_segments_pair_only_with_segments_containing_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_join, "SLICE_SIZE", 32)
    captured_pairs = []
    original_segment_pairs = hamming_join._segment_pairs

    def capture_segment_pairs(*args):
        captured_pairs.append(original_segment_pairs(*args))
        return captured_pairs[-1]

    monkeypatch.setattr(hamming_join, "_segment_pairs", capture_segment_pairs)
    # Each border value is within Hamming distance 4 of one cluster member; the singleton of none.
    cluster = range(2_048)
    border = [15 << 20 | 700, 15 << 40 | 1_300]
    singleton = 31 << 30
    fingerprints_df = materialize(
        make_df(spark, zip([*cluster, *border, singleton]), fingerprint="bigint")
    )
    actual = hamming_join.hamming_components(fingerprints_df, 4).collect()
    assert_same_rows(actual, [(value, 0) for value in [*cluster[1:], *border]])
    num_segments = 4 * len(cluster) // hamming_join.SLICE_SIZE
    assert captured_pairs[0].count() < 2 * num_segments


@given(*[st.lists(st.integers(0, 2**9), min_size=1, max_size=40)] * 2)
def test_cross_tree_search_returns_exactly_the_close_pairs_between_trees(left, right):
    values = np.array(left + right, np.uint64)
    sides = np.arange(len(values)) >= len(left)
    batches = GrayIndex(values, sides).close_pairs(2, across=True)
    is_match = (np.bitwise_count(values[:, None] ^ values) <= 2) & (
        sides[:, None] < sides
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*is_match.nonzero())
    )


@given(st.integers(1, 10**12), st.sets(st.integers(0, 63), max_size=6))
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(corpus_size, bits):
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        mask & diff_mask == 0
        for mask in hamming_join.bucket_masks(corpus_size, len(bits))
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).select(F.shiftleft("id", 56).alias("code"))
    sorted_codes = (
        codes_df.orderBy(hamming_join.gray_rank(F.col("code")))
        .toArrow()["code"]
        .to_numpy()
    )
    values = sorted_codes.view(np.uint64)
    assert values[0] == 0 and set(np.bitwise_count(values[1:] ^ values[:-1])) == {1}


def test_index_prunes_most_pairs_without_false_negatives():
    ranks = np.unique(np.random.default_rng(0).integers(0, 2**20, 4_000, np.uint64))
    values = ranks ^ (ranks >> 1)
    index = GrayIndex(values)
    actual = sorted(pair for batch in index.close_pairs(1) for pair in zip(*batch))
    assert actual == sorted(
        zip(*np.triu(np.bitwise_count(values[:, None] ^ values) == 1).nonzero())
    )
    assert index.comparisons < len(values) ** 2 / 10


def test_dense_cluster_is_connected_without_comparing_most_close_pairs():
    ranks = np.arange(4_096, dtype=np.uint64)
    pair_index, cluster_index = (GrayIndex(ranks ^ (ranks >> 1)) for _ in range(2))
    assert sum(len(a) for a, _ in pair_index.close_pairs(4)) > 1_000_000
    assert not cluster_index.groups(4).roots.any()
    assert cluster_index.comparisons < pair_index.comparisons / 10

"""Tests that sharding matches best-fit decreasing, with intact groups and contiguous slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.best_fit import best_fit_decreasing, compute_balanced_capacity
from playmart.llm.sharding import assign_shards
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, read_table_rows

SIZES = st.lists(st.integers(1, 60), min_size=1, max_size=200)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def compute_bin_loads(sizes, assignments):
    loads = Counter()
    bin_ids = (bin_id for bin_id, count in assignments for _ in range(count))
    for bin_id, size in zip(bin_ids, sorted(sizes, reverse=True), strict=True):
        loads[bin_id] += size
    return loads


def reference_best_fit(sizes, capacity):
    loads = Counter()
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id in loads if loads[bin_id] + size <= capacity
        ]
        loads[max(candidate_bins, key=loads.get, default=len(loads))] += size
    return loads


def validate_and_get_shard_sizes(actual, input_rows):
    """Assert that rows match, slots are contiguous and groups are intact; return bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in actual], expected)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for row in actual:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        assert shard_by_group.setdefault(row.text_crc32, row.shard) == row.shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@given(SIZES, st.integers(1, 150))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    assignments = best_fit_decreasing(histogram(sizes), capacity)
    assert compute_bin_loads(sizes, assignments) == reference_best_fit(sizes, capacity)


@given(SIZES, st.integers(1, 12))
def test_fixed_bin_count_balances_loads_within_max_item_size(sizes, num_bins):
    capacity = compute_balanced_capacity(histogram(sizes), sum(sizes), num_bins)
    loads = compute_bin_loads(
        sizes, best_fit_decreasing(histogram(sizes), capacity, num_bins)
    )
    assert sorted(loads) == list(range(min(num_bins, len(sizes))))
    assert max(loads.values()) - min(loads.values()) <= max(sizes)


def test_tree_stays_shallow_when_bins_are_inserted_in_sorted_order():
    size_counts = [(size, 1) for size in range(20_000, 10_000, -1)]
    assert len(dict(best_fit_decreasing(size_counts, 20_000))) == 10_000


def test_report_has_forty_balanced_shards(spark, sample_folder):
    actual = queries.even_shards(spark, sample_folder).collect()
    loads = validate_and_get_shard_sizes(
        actual, read_table_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_sharding_by_capacity_matches_best_fit_with_skewed_groups_and_sizes(spark):
    rows = [(n, "hot") for n in range(300)] + [(n, str(n)) for n in range(300, 700)]
    rows += [(n, "x" * (n * n % 509)) for n in range(700, 900)]
    actual = assign_shards(make_corpus(spark, rows), capacity=1_000).collect()
    sizes = [
        (len(text) + 16) * count for text, count in Counter(dict(rows).values()).items()
    ]
    assert validate_and_get_shard_sizes(actual, rows) == reference_best_fit(
        sizes, 1_000
    )


def test_edge_case_assignments_are_independent_of_partitioning(odd_docs):
    actual = assign_shards(odd_docs, shards=4).collect()
    assert sorted(validate_and_get_shard_sizes(actual, EDGE_CASE_ROWS)) == [0, 1, 2, 3]
    assert_same_rows(assign_shards(odd_docs.repartition(3), shards=4).collect(), actual)


def test_custom_group_key_treats_nulls_as_one_group(spark):
    docs_df = make_corpus(spark, [(n, f"text {n}") for n in range(6)])
    sharded_df = assign_shards(
        docs_df, shards=6, group_by=F.nullif(F.col("doc_id") % 2, F.lit(0))
    )
    assert collect_sorted_rows(
        sharded_df.groupBy("shard").agg(F.sum("doc_id")).drop("shard")
    ) == [(6,), (9,)]


def test_accepts_empty_input_but_requires_shard_count_or_capacity(no_docs):
    assert assign_shards(no_docs, shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_docs)

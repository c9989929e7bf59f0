"""Tests for the generic operators against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators import joins, overlaps
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frequent import find_heavy_hitters
from playmart.operators.graphs import connected_components, page_rank
from playmart.operators.numbering import (
    sort_across_partitions,
    with_dense_key,
    with_lead_columns,
)
from playmart.operators.overlaps import find_nearest_sets, find_similar_sets
from playmart.operators.sets import unseen
from playmart.operators.timelines import Timeline
from playmart.storage.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.samples import make_df


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


def count_rows_per_partition(df):
    return Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, how):
    keys = [1] * 300 + [2] * 90 + [None] * 60 + list(range(3, 30))
    df = make_df(spark, enumerate(keys), id="int", key="int").repartition(8, "id")
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], key="bigint", value="string"
    )
    joined_df = joins.lookup_join(df, lookup_df, "key", how)
    assert joined_df.columns == df.join(lookup_df, "key", how).columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 1600, numPartitions=16).select((F.col("id") * 0).alias("key"))
    joined_df = joins.lookup_join(df, spark.range(5).toDF("key"), "key")
    assert max(count_rows_per_partition(joined_df).values()) <= 1600 / 3


@pytest.mark.usefixtures("as_if_large")
def test_find_hot_keys_keeps_most_frequent_when_capped(spark, monkeypatch):
    df = make_df(spark, zip([1] * 100 + [2] * 60 + [3] * 40 + [4]), key="int")
    assert collect_sorted_rows(joins.find_hot_keys(df, ["key"]), "tasks") == [
        (2,),
        (3,),
        (5,),
    ]
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    assert collect_sorted_rows(joins.find_hot_keys(df, ["key"]), "tasks") == [
        (3,),
        (5,),
    ]


def test_lookup_join_broadcasts_only_small_lookups(spark):
    df = spark.range(10**9).selectExpr("id % 10 AS key")
    small_df, large_df = (spark.range(size).toDF("key") for size in (10, 10**9))
    plans = [
        physical_plan(joins.lookup_join(df, lookup_df, "key", counted_in=small_df))
        for lookup_df in (small_df, large_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.usefixtures("many_tasks")
def test_dense_keys_follow_sort_order_regardless_of_partitioning(spark):
    values = Random(0).choices([None, 5, 5, 5, *range(40)], k=500)
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    for num_partitions in (1, 7):
        df = make_df(spark, zip(values), value="int").repartition(num_partitions)
        keyed_df = with_dense_key(
            df, "key", [F.asc_nulls_last("value")], seed=10, step=3
        )
        assert collect_sorted_rows(keyed_df) == [
            (10 + 3 * i, value) for i, value in enumerate(sorted_values)
        ]


@pytest.mark.usefixtures("many_tasks")
def test_sort_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 1600, numPartitions=16).select(
        (F.col("id") * 0).alias("value")
    )
    assert (
        max(
            count_rows_per_partition(
                sort_across_partitions(duplicates_df, ["value"])
            ).values()
        )
        <= 1600 / 4
    )


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_lead_columns_match_partitioned_window(spark):
    groups = Random(0).choices([1] * 20 + list(range(30)), k=200)
    df = make_df(spark, enumerate(groups), id="int", group="int")
    window = Window.partitionBy("group").orderBy(F.desc("id"))
    lead_cols = [f"next_{offset}" for offset in range(1, 10)]
    expected_df = df.select(
        "*", *(F.lead("id", offset).over(window) for offset in range(1, 10))
    )
    assert collect_sorted_rows(
        with_lead_columns(df, "group", [F.desc("id")], "id", lead_cols)
    ) == collect_sorted_rows(expected_df)


def test_timeline_propagates_values_across_time_buckets(spark):
    rng = Random(0)
    event_keys = rng.sample(list(product(range(3), range(-60, 60))), 90)
    rows = [(group, ts, rng.randrange(-3, 9)) for group, ts in event_keys]
    timeline = Timeline(["group"], "time", slice_ms=7)
    result_df = materialize(
        make_df(spark, rows, group="int", time="bigint", amount="int")
    )
    result_df = timeline.with_next(result_df, "time", "next")
    result_df = timeline.with_previous(result_df, "time", "previous")
    result_df = timeline.with_running_total(result_df, F.col("amount"), "total")
    assert_same_rows(
        result_df.select("group", "time", "next", "previous", "total").collect(),
        (
            (
                group,
                ts,
                min((t for g, t, _ in rows if g == group and t > ts), default=None),
                max((t for g, t, _ in rows if g == group and t < ts), default=None),
                sum(amount for g, t, amount in rows if g == group and t <= ts),
            )
            for group, ts, _ in rows
        ),
    )


@pytest.mark.parametrize("verdicts", [[True], [False, True], [False, False]])
def test_unseen_compares_full_rows_under_every_broadcast_strategy(
    spark, monkeypatch, verdicts
):
    stub_results = iter(verdicts)
    monkeypatch.setattr(
        "playmart.operators.sets.fits_broadcast", lambda _: next(stub_results)
    )
    # Spark's hash skips nulls, so the first two rows produce a hash collision.
    batch = [("a", None), (None, "a"), (None, "a"), (None, None)]
    history = [("a", None), (None, None), *((str(i), "") for i in range(50))]
    new_df = unseen(
        *(make_df(spark, rows, x="string", y="string") for rows in (batch, history))
    )
    assert (
        collect_sorted_rows(new_df) == [(None, "a")]
        and next(stub_results, None) is None
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs(spark, limit):
    rng = Random(limit)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(160)}
    )
    left_df, right_df = (
        make_df(spark, zip(texts), **{name: "string"}) for name in ("left", "right")
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(texts, texts)
    )
    expected = [pair for pair in distances if pair[2] <= limit]
    assert_same_rows(
        edit_distance_join(left_df, right_df, "left", "right", limit).collect(),
        expected,
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN 'hit 😀' WHEN id % 300 = 1 THEN ''
        WHEN id % 1200 = 2 THEN 'rare' ELSE string(id) END AS value"""
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(value_expr)
    actual = dict(find_heavy_hitters(df, "value", share=0.002, error=0.0005).collect())
    assert actual == {
        "hit 😀": pytest.approx(200_000, abs=300),
        "": pytest.approx(2000, abs=300),
    }


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(120), 120)))
    edges += [(500, leaf) for leaf in range(450, 550)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    result_df = connected_components(make_df(spark, edges, a="int", b="int"))
    expected = brute_force.components(edges).items()
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_page_rank_is_accurate_for_hubs_rank_sinks_and_dangling_nodes(spark):
    rng = Random(0)
    targets = [rng.choice([0, rng.randrange(60)]) for _ in range(150)]
    weights = Counter((rng.randrange(40), target) for target in targets)
    weights.update({(0, 70): 3, (70, 71): 1, (71, 70): 1})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, rows, source="int", target="int", weight="int")
    scores = dict(
        page_rank(make_df(spark, zip(range(80)), node="int"), edges_df).collect()
    )
    assert scores == pytest.approx(brute_force.page_rank(range(80), weights), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.fixture(scope="module")
def sets():
    """Generate sets with skewed item frequencies, including some near-duplicates."""
    rng, item_sets = Random(0), []
    for _ in range(70):
        items = {int(rng.paretovariate(0.4)) % 150 for _ in range(rng.randrange(1, 50))}
        if item_sets and rng.random() < 0.5:
            shared_items = {
                item for item in sorted(rng.choice(item_sets)) if rng.random() < 0.8
            }
            items = shared_items | set(sorted(items)[-3:])
        item_sets.append(items)
    return item_sets


def make_set_members_df(spark, sets):
    rows = ((set_id, item) for set_id, items in enumerate(sets) for item in items)
    return make_df(spark, rows, set_id="int", item="int")


def reference_overlaps(sets):
    pairs = combinations(enumerate(sets), 2)
    return [(i, j, len(a & b), len(a & b) / len(a | b)) for (i, a), (j, b) in pairs]


def nearest(sets, min_shared, top_n):
    neighbors = defaultdict(list)
    for i, j, shared, jaccard in reference_overlaps(sets):
        if shared >= min_shared:
            neighbors[i].append((-jaccard, j, shared))
            neighbors[j].append((-jaccard, i, shared))
    return [
        (i, rank, j, shared, -neg_jaccard)
        for i, candidates in neighbors.items()
        for rank, (neg_jaccard, j, shared) in enumerate(
            sorted(candidates)[:top_n], start=1
        )
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(("min_shared", "places"), [(1, 30), (3, 30), (2, 2)])
def test_nearest_sets(spark, sets, min_shared, places):
    result_df = find_nearest_sets(make_set_members_df(spark, sets), min_shared, places)
    assert_same_rows(result_df.collect(), nearest(sets, min_shared, places))


def test_nearest_sets_bounds_candidate_pairs_when_all_sets_share_items(
    spark, monkeypatch
):
    sets = [
        {-1, -2, -3, n // 2, *range(1000 * n, 1000 * n + n % 5)} for n in range(1, 401)
    ]
    original, candidate_dfs = overlaps._meetings, []
    monkeypatch.setattr(
        overlaps,
        "_meetings",
        lambda *args: candidate_dfs.append(original(*args)) or candidate_dfs[-1],
    )
    assert_same_rows(
        find_nearest_sets(make_set_members_df(spark, sets), 3, 10).collect(),
        nearest(sets, 3, 10),
    )
    assert sum(df.count() for df in candidate_dfs) < 5 * len(sets)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7])
def test_similar_sets(spark, sets, threshold):
    expected = [pair for pair in reference_overlaps(sets) if pair[3] >= threshold]
    assert len(expected) > 5
    assert_same_rows(
        find_similar_sets(make_set_members_df(spark, sets), threshold).collect(),
        expected,
    )

"""Tables are written with their declared physical layout, and queries take advantage of it."""

import re
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.audits.layouts import build_layout_report
from playmart.plans import layouts
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces, register_tables
from playmart.tables import DIM_ARTIST, DIM_SONG, DIM_TIME, DIM_USER, FACT_SONGPLAYS
from tests.compare import physical_plan, collect_sorted_rows


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "table", [FACT_SONGPLAYS, DIM_USER, DIM_TIME], ids=lambda t: t.name
)
def test_file_sort_key_ranges_overlap_only_at_boundaries(
    spark, awkward_folder, warehouse, table
):
    df = Star.open(spark, awkward_folder).table(table)
    files = sorted(warehouse.publish_table(table, df).inputFiles())
    keys = [
        key for path in files for key in pq.read_table(path)[table.sort_key].to_pylist()
    ]
    assert len(files) > 1 and len(keys) == df.count()
    assert all(a <= b for a, b in pairwise(key for key in keys if key is not None))


def test_range_read_pushes_down_predicates(spark, awkward_folder, warehouse):
    warehouse.publish_table(DIM_USER, Star.open(spark, awkward_folder).dim_user)
    users_df = layouts.read_range(warehouse.current(), DIM_USER, 3, 5)
    assert collect_sorted_rows(users_df.select("user_id").distinct()) == [(3,), (4,)]
    assert "GreaterThanOrEqual(user_id,3), LessThan(user_id,5)" in physical_plan(
        users_df
    )


def test_time_range_read_prunes_date_partitions(spark, awkward_folder, warehouse):
    warehouse.publish_table(FACT_SONGPLAYS, Star.open(spark, awkward_folder).plays)
    time_range = "20250104003000", "20250105010000"
    plays_df = layouts.read_range(warehouse.current(), FACT_SONGPLAYS, *time_range)
    partitions_read = {Path(file).parent.name for file in plays_df.inputFiles()}
    assert partitions_read == {"part=2025-01-04", "part=2025-01-05"}


def test_range_read_rejects_table_without_sort_key(warehouse):
    with pytest.raises(ValueError, match="no sort key"):
        layouts.read_range(warehouse.current(), DIM_SONG, "a", "b")


@pytest.mark.parametrize("table", [DIM_SONG, DIM_ARTIST], ids=lambda t: t.name)
def test_sql_group_by_distribution_key_avoids_shuffle_after_appends(
    spark, warehouse, table
):
    draft = warehouse.draft()
    namespaces = Namespaces.unique()
    key = table.distributed_by
    for _ in range(2):
        draft.append(table, spark.range(50), [key])
    register_tables(draft.publish(), namespaces, [table])
    counts_df = spark.sql(
        f"SELECT count(*) FROM {namespaces.name_of(table)} GROUP BY {key}"
    )
    assert (
        "Exchange" not in physical_plan(counts_df)
        and collect_sorted_rows(counts_df) == [(2,)] * 50
    )


def test_layout_audit_counts_misplaced_rows(spark, warehouse):
    draft = warehouse.draft()
    unsorted_table = replace(DIM_USER, sort_key=None)
    draft.append(unsorted_table, spark.range(3, 0, -1, numPartitions=1), ["user_id"])
    draft.append(
        unsorted_table,
        spark.range(8, numPartitions=2).selectExpr("id % 4"),
        ["user_id"],
    )
    draft.append(replace(DIM_SONG, distributed_by=None), spark.range(5), ["song_id"])
    report_df = build_layout_report(draft).filter("misplaced_rows > 0")
    assert collect_sorted_rows(report_df, "table_name", "misplaced_rows") == [
        ("dim_song", 5),
        ("dim_user", 2 + 4),
    ]


def test_bucketed_join_avoids_shuffle_regardless_of_bucket_count(
    spark, awkward_folder, warehouse
):
    namespaces = Namespaces.unique()
    star = Star.open(spark, awkward_folder)
    results = []
    for num_buckets in (2, 5):
        layouts.colocate_songs_and_plays(warehouse, namespaces, star, num_buckets)
        stats_df = layouts.get_song_play_stats(warehouse, namespaces)
        assert "hashpartitioning" not in physical_plan(stats_df)
        results.append(collect_sorted_rows(stats_df))
    assert results[0] == results[1]


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_bypass_bucketed_scan(spark, awkward_folder, warehouse):
    namespaces = Namespaces.unique()
    layouts.colocate_songs_and_plays(
        warehouse, namespaces, Star.open(spark, awkward_folder)
    )
    bucketed_flags = re.findall(
        r"Bucketed: (\w+)",
        physical_plan(layouts.get_song_play_stats(warehouse, namespaces)),
    )
    assert bucketed_flags == ["true", "true", "true", "false"]

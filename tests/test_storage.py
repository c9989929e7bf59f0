"""Tests for publishing, catalog registration and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playmart.plans.compaction import compact_tables
from playmart.session import run_concurrently
from playmart.storage.catalog import Namespaces, register_tables
from playmart.storage.scratch import (
    IterationMaterializer,
    materialize,
    get_checkpoint_folder,
    short_lived_intermediates,
)
from playmart.storage.warehouse import StaleDraftError, collect_day_partitions
from playmart.tables import Table, fields
from tests.compare import collect_sorted_rows
from tests.samples import make_df

NUMBERS = Table("numbers", fields(id="bigint"))
OTHERS = Table("others", fields(id="bigint"))
PAIRS = Table("pairs", fields(hour="int", year="int", note="string"))
DAILY = Table("daily", fields(day="date", value="int"), split_by="day")


def exists(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_draft_is_invisible_until_published_atomically(spark, warehouse):
    draft = warehouse.draft()
    draft.append(NUMBERS, spark.range(2))
    draft.append(OTHERS, spark.range(3))
    assert draft.read(NUMBERS).count() == 2
    assert warehouse.current().read(NUMBERS).count() == 0
    draft.publish()
    assert [warehouse.current().read(table).count() for table in (NUMBERS, OTHERS)] == [
        2,
        3,
    ]


def test_table_overwrite_preserves_existing_readers_and_files(spark, warehouse):
    original_df = warehouse.publish_table(NUMBERS, spark.range(2))
    warehouse.publish_table(NUMBERS, spark.range(5))
    assert (original_df.count(), warehouse.current().read(NUMBERS).count()) == (2, 5)
    assert warehouse.unused_paths() == warehouse.snapshot(1).paths(NUMBERS)
    assert warehouse.unused_paths(keep_versions=2) == []


def test_conflicting_write_to_same_table_is_rejected(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.append(NUMBERS, spark.range(1))
    warehouse.publish_table(NUMBERS, spark.range(2))
    with pytest.raises(StaleDraftError):
        stale_draft.publish()
    assert warehouse.current().read(NUMBERS).count() == 2


def test_jobs_on_different_tables_publish_concurrently(spark, warehouse):
    tables = [Table(f"table_{index}", NUMBERS.fields) for index in range(6)]
    drafts = [warehouse.draft() for _ in tables]
    for draft, table in zip(drafts, tables):
        draft.create(table)
    run_concurrently(spark, *(draft.publish for draft in drafts))
    assert warehouse.versions() == [1, 2, 3, 4, 5, 6]
    assert all(map(warehouse.current().has, tables))


def test_append_resolves_columns_by_name_or_column_list_and_casts_types(
    spark, warehouse
):
    draft = warehouse.draft()
    draft.append(
        PAIRS,
        make_df(spark, [("n", 2018, 21)], note="string", year="bigint", hour="int"),
    )
    draft.append(
        PAIRS, make_df(spark, [(2019.0, 9)], a="double", b="bigint"), ["year", "hour"]
    )
    assert collect_sorted_rows(draft.read(PAIRS)) == [(9, 2019, None), (21, 2018, "n")]
    with pytest.raises(ValueError, match="no column day"):
        draft.append(PAIRS, spark.range(1), ["day"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: DAILY.conform(
        make_df(spark, pairs, day="string", value="int")
    )


def test_day_partitions_are_read_and_overwritten_independently(warehouse, rows):
    draft = warehouse.draft()
    draft.append(DAILY, rows(("2025-01-01", 1), ("2025-01-02", 2), (None, 3)))
    unchanged_paths = draft.paths(DAILY, ["2025-01-01"])
    updates_df = rows(("2025-01-02", 20), (None, 30))
    assert collect_sorted_rows(
        draft.read(DAILY, collect_day_partitions(updates_df, "day")), "value"
    ) == [(2,), (3,)]
    draft.replace_days(DAILY, updates_df)
    assert collect_sorted_rows(draft.read(DAILY), "value") == [(1,), (20,), (30,)]
    assert draft.paths(DAILY, ["2025-01-01"]) == unchanged_paths
    draft.publish()
    replaced_partitions = [Path(path).name for path in warehouse.unused_paths()]
    assert replaced_partitions == ["part=2025-01-02", "part=undated"]


def test_catalog_table_includes_all_published_appends_and_excludes_drafts(
    spark, warehouse
):
    draft = warehouse.draft()
    namespaces = Namespaces.unique()
    draft.append(NUMBERS, spark.range(2))
    draft.append(NUMBERS, spark.range(3))
    published = draft.publish()
    warehouse.draft().append(NUMBERS, spark.range(100))
    register_tables(published, namespaces, [NUMBERS, OTHERS])
    assert [
        spark.table(namespaces.name_of(table)).count() for table in (NUMBERS, OTHERS)
    ] == [5, 0]


def test_compaction_preserves_rows_and_metadata(spark, warehouse):
    draft = warehouse.draft()
    for start in (0, 10):
        draft.append(NUMBERS, spark.range(start, start + 10))
    draft.set_note(NUMBERS, "last_batch", 7)
    draft.publish()
    compacted = compact_tables(warehouse, [NUMBERS, OTHERS])
    assert collect_sorted_rows(compacted.read(NUMBERS)) == [
        (number,) for number in range(20)
    ]
    assert len(compacted.read(NUMBERS).inputFiles()) == 1
    assert compacted.note(NUMBERS, "last_batch") == 7


def test_compaction_skips_large_folders_and_already_compact_partitions(warehouse, rows):
    draft = warehouse.draft()
    draft.append(
        DAILY, rows(("2025-01-01", 0), *(("2025-01-02", n * n) for n in range(9000)))
    )
    unchanged_paths = draft.paths(DAILY)
    for _ in range(2):
        draft.append(DAILY, rows(("2025-01-02", 0)))
    before = draft.publish()
    after = compact_tables(warehouse, [DAILY], below_bytes=10_000)
    assert after.paths(DAILY)[:-1] == unchanged_paths
    assert collect_sorted_rows(after.read(DAILY)) == collect_sorted_rows(
        before.read(DAILY)
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or get_checkpoint_folder(spark)
    assert materialized_df.inputFiles()
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_only_intermediates_created_inside_context_are_deleted(spark):
    before_df = materialize(spark.range(1))
    with short_lived_intermediates():
        scoped_df = materialize(spark.range(1))
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    after_df = materialize(spark.range(1))
    assert [exists(before_df), exists(scoped_df), exists(after_df)] == [
        True,
        False,
        True,
    ]
    assert not exists(thread_df)


def test_iteration_materializer_retains_only_latest_result(spark):
    materializer = IterationMaterializer(spark)
    first_df = materializer.run(spark.range, 3)
    second_df = materializer.run(first_df.selectExpr, "id + 1 AS id")
    assert not exists(first_df) and collect_sorted_rows(second_df) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

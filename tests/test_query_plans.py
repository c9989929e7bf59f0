"""Tests for physical plan properties that matter at scale but do not show up in small results."""

import re

import pytest

from playmart.audits import queries as audits
from playmart.audits.keys import audit_join_cardinality
from playmart.cli import QUERIES
from playmart.operators import joins
from playmart.operators.numbering import top_n_per_group
from playmart.plans.building import write_star
from playmart.reports import queries as reports
from playmart.sources.folders import LOG_LINES, DataFolder
from playmart.sources.records import validate_records, filter_valid_records
from playmart.star.events import filter_user_events
from playmart.star.joins import resolved_plays, wide_plays
from playmart.star.model import Star
from playmart.tables import JOIN_KEYS
from tests.compare import physical_plan, collect_sorted_rows
from tests.samples import LOG_FEED


@pytest.mark.parametrize(
    "name",
    [
        "resolved_songplays",
        "fact_reference_audit",
        "fuzzy_title_matches",
        "json_field_drift",
        "calendar_rollup",
        "rolling_active_users",
        "session_summary",
        "staging_column_profile",
    ],
)
def test_plan_has_no_python_udfs_or_non_equi_joins(spark, sample_folder, name):
    plan = physical_plan(QUERIES[name](spark, sample_folder))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_folder):
    plan = physical_plan(reports.plays_by_hour(spark, sample_folder))
    assert (
        "ReadSchema: struct<level:string,song:string,ts:bigint,user_id:string>" in plan
    )
    assert "IsNotNull(song)" in plan


def test_small_song_catalog_is_broadcast_without_shuffling_logs(spark, sample_folder):
    plan = physical_plan(Star.open(spark, sample_folder).fact_songplays)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(song#" not in plan


def test_json_is_parsed_once_despite_downstream_filters(spark, sample_folder):
    validated_df = validate_records(
        DataFolder(spark, sample_folder).read(LOG_LINES), LOG_FEED
    )
    plan = physical_plan(filter_user_events(filter_valid_records(validated_df)))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS g"), ["g"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in physical_plan(top_df)


def test_totals_are_returned_for_empty_input(spark, empty_folder):
    assert collect_sorted_rows(reports.calendar_rollup(spark, empty_folder)) == [
        ("all", *[None] * 3, *[0] * 4)
    ]
    audit_df = audits.fact_reference_audit(spark, empty_folder).drop("dimension")
    assert collect_sorted_rows(audit_df) == [(0, 0, 0, 0)] * 5
    profile_df = audits.staging_column_profile(spark, empty_folder)
    assert (
        collect_sorted_rows(profile_df, "row_count", "distinct_count", "max_bytes")
        == [(0, 0, None)] * 28
    )


@pytest.mark.usefixtures("as_if_large")
def test_star_join_scans_for_hot_keys_at_most_once(
    spark, awkward_folder, warehouse, monkeypatch
):
    source_star = Star.open(spark, awkward_folder)
    draft = warehouse.draft()
    write_star(draft, source_star.stage_logs, source_star.stage_songs)
    original, scans = joins.find_hot_keys, []
    monkeypatch.setattr(
        joins, "find_hot_keys", lambda *args: scans.append(1) or original(*args)
    )
    assert (
        "Exchange" not in physical_plan(resolved_plays(Star.from_snapshot(draft)))
        and not scans
    )

    for table, key in JOIN_KEYS.items():
        draft.rewrite(table, draft.read(table).where(f"xxhash64({key}) % 4 != 0"))
    star = Star.from_snapshot(draft)
    expected_df = star.plays
    for table, key in JOIN_KEYS.items():
        expected_df = expected_df.join(star.table(table), key, "semi")
    resolved_df = resolved_plays(star)
    assert (
        collect_sorted_rows(resolved_df)
        == collect_sorted_rows(expected_df, *resolved_df.columns)
        != []
    )
    audit_join_cardinality(star)
    wide_plays(star)
    assert len(scans) == 3

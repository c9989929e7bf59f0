"""Named audit queries. ``folder`` is a warehouse or a data folder; see ``Star.open``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.audits import deliveries, inventory, keys, matching, volumes
from playmart.operators.frequent import find_heavy_hitters
from playmart.operators.sets import union_all
from playmart.session import run_concurrently
from playmart.sources.folders import LOG_LINES, DataFolder
from playmart.star.model import Star
from playmart.tables import STAGING_TABLES, STAR_TABLES, Table


def json_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types in a data folder's raw delivery, flagging unmapped fields."""
    delivery = DataFolder(spark, folder).delivery()
    return union_all(
        deliveries.detect_schema_drift(feed, df) for feed, df in delivery.items()
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report event lateness in a data folder's raw delivery, to size a load's lookback window."""
    data_folder = DataFolder(spark, folder)
    return deliveries.summarize_arrival_delays(
        data_folder.log_feed(), data_folder.read(LOG_LINES)
    )


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, empty strings and maximum width for every staging column."""
    star = Star.open(spark, folder)
    return union_all(
        inventory.profile_columns(t.name, star.table(t)) for t in STAGING_TABLES
    )


def daily_volume_check(
    spark: SparkSession, folder: str, factor: float = 1.6
) -> DataFrame:
    """Compare daily volume with a same-weekday baseline to find missing or duplicate deliveries."""
    return volumes.check_daily_volumes(Star.open(spark, folder).stage_logs, factor)


def resent_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate staged events per day and the extra plays they cause."""
    star = Star.open(spark, folder)
    return volumes.resent_events(star.stage_logs, star.dim_song)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the star schema, and their conflicting columns."""
    star = Star.open(spark, folder)

    def audit_table(table: Table) -> DataFrame:
        return keys.find_key_violations(table, star.table(table))

    audits = (partial(audit_table, table) for table in STAR_TABLES if table.primary_key)
    return union_all(run_concurrently(spark, *audits))


def fact_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plays dropped or fanned out by each dimension join and by the full star join."""
    return keys.audit_join_cardinality(Star.open(spark, folder))


def title_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles shared by multiple songs and count the extra plays they cause."""
    star = Star.open(spark, folder)
    return matching.find_title_fanout(star.stage_logs, star.dim_song)


def daily_match_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily events with no song, no title match, one match or multiple matches."""
    star = Star.open(spark, folder)
    return matching.reconcile_daily_events(star.stage_logs, star.dim_song)


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """List played titles that are missing from the catalog and so dropped from the fact table."""
    star = Star.open(spark, folder)
    return matching.find_unmatched_titles(star.stage_logs, star.dim_song)


def fuzzy_title_matches(
    spark: SparkSession, folder: str, max_distance: int = 2
) -> DataFrame:
    """Find catalog songs for unmatched titles that differ only by case, spaces or a typo."""
    star = Star.open(spark, folder)
    return matching.find_fuzzy_matches(star.stage_logs, star.stage_songs, max_distance)


def approx_heavy_titles(
    spark: SparkSession, folder: str, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find the heavy-hitter titles that skew the title join, with estimated event counts."""
    heavy_hitters = find_heavy_hitters(
        Star.open(spark, folder).stage_logs, "song", share, error
    )
    return heavy_hitters.withColumnRenamed("estimate", "events")

"""Data volume checks, per day and between warehouse versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import utc_date
from playmart.operators.calendars import find_main_day_range
from playmart.operators.copies import find_duplicate_rows
from playmart.operators.sets import filter_not_null, union_all
from playmart.star.facts import key_songs_by_title
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Snapshot
from playmart.tables import STAR_TABLES, Table

# A day is compared with the same weekday of this many weeks before and after it.
WEEKS_COMPARED = 4


def resent_events(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Count duplicate staged events and the extra plays they add, per UTC date with duplicates.

    A full build does not deduplicate events, so this shows how much resends inflate daily plays.
    """
    duplicate_counts = (
        find_duplicate_rows(logs)
        .groupBy(utc_date(F.col("ts")).alias("event_date"), "song")
        .agg(F.count("*").alias("events"), F.sum("extra").alias("extra"))
    )
    song_counts = (
        key_songs_by_title(dim_song).groupBy("song").agg(F.count("*").alias("songs"))
    )
    return (
        duplicate_counts.join(song_counts, "song", "left")
        .fillna(0, "songs")
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("resent_events"),
            F.sum("extra").alias("extra_copies"),
            F.sum(F.col("extra") * F.col("songs")).alias("extra_plays"),
        )
    )


def check_daily_volumes(logs: DataFrame, factor: float = 1.6) -> DataFrame:
    """Compare each UTC date's event count with ``expected``, that weekday's median in nearby weeks.

    Every date in the range from ``find_main_day_range`` gets a row. Its ``verdict`` is ``missing``
    if it has no events, ``low`` or ``high`` if off by a ratio of at least ``factor``, null without
    a baseline, and ``normal`` otherwise. Dates with events outside that range are ``stray``.
    """
    event_days = filter_not_null(
        logs.select(F.unix_date(utc_date(F.col("ts"))).alias("day")), "day"
    )
    daily_counts = materialize(event_days.groupBy("day").count())
    day_range = find_main_day_range(dict(daily_counts.collect()))
    date_spine = logs.sparkSession.range(
        day_range.start, day_range.stop, numPartitions=1
    )
    day_offsets = [
        7 * weeks for weeks in range(-WEEKS_COMPARED, WEEKS_COMPARED + 1) if weeks
    ]
    baseline = (
        daily_counts.withColumn("shift", F.explode(F.lit(day_offsets)))
        .groupBy((F.col("day") + F.col("shift")).alias("day"))
        .agg(F.median("count").alias("expected"))
    )
    event_count = F.coalesce("count", F.lit(0))
    expected = F.col("expected")
    verdict = (
        F.when(~F.col("day").between(day_range.start, day_range.stop - 1), "stray")
        .when(event_count == 0, "missing")
        .when(event_count * factor <= expected, "low")
        .when(event_count >= expected * factor, "high")
        .when(expected.isNotNull(), "normal")
    )
    return (
        date_spine.selectExpr("int(id) AS day")
        .join(baseline, "day", "left")
        .join(daily_counts, "day", "full")
        .select(F.date_from_unix_date("day"), event_count, expected, verdict)
        .toDF("event_date", "events", "expected", "verdict")
    )


def diff_versions(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count rows ``added`` and ``removed`` in ``after`` per star table, including duplicates.

    Play ids are ignored because a rebuild changes them. Files shared by both versions are
    skipped, so diffing an append reads only the appended data.
    """

    def diff_table(table: Table) -> DataFrame:
        columns = [name for name in table.columns if name != "songplay_id"]
        added_df = after.read_unshared(table, before).withColumn("change", F.lit(1))
        removed_df = before.read_unshared(table, after).withColumn("change", F.lit(-1))
        changes_df = added_df.unionByName(removed_df)
        before_paths = set(before.paths(table))
        after_paths = set(after.paths(table))
        # Additions and removals can cancel out only if both versions have unshared files.
        if before_paths - after_paths and after_paths - before_paths:
            changes_df = changes_df.groupBy(*columns).agg(
                F.sum("change").alias("change")
            )
        return changes_df.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(greatest(change, 0)), 0) AS added",
            "coalesce(sum(greatest(-change, 0)), 0) AS removed",
        )

    return union_all(diff_table(table) for table in STAR_TABLES)

"""Usage reports by time, platform and user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import platform
from playmart.functions.times import (
    DAY_MS,
    MINUTE_MS,
    is_valid_epoch_ms,
    is_weekend,
    utc_date,
)
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null
from playmart.operators.timelines import Timeline
from playmart.reports import measures
from playmart.star.events import FREE_LEVEL, PAID_LEVEL, is_listen
from playmart.storage.scratch import materialize


def usage_by_hour(plays: DataFrame) -> DataFrame:
    """Count plays and listeners by UTC hour of day, separately for weekends and weekdays.

    The hour and weekend flag match the time dimension but are derived here to avoid a join.
    """
    start_ts = F.col("start_ts")
    return (
        filter_not_null(plays, "start_ts")
        .groupBy(
            is_weekend(start_ts).alias("is_weekend"), F.hour(start_ts).alias("hour")
        )
        .agg(
            measures.plays(),
            F.count_if(F.col("level") == FREE_LEVEL).alias("free_plays"),
            F.count_if(F.col("level") == PAID_LEVEL).alias("paid_plays"),
            measures.listeners(),
        )
    )


def usage_by_platform(plays: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions by device platform and subscription level."""
    return plays.groupBy(platform(F.col("user_agent")).alias("platform"), "level").agg(
        measures.plays(), measures.listeners(), measures.sessions()
    )


def usage_by_gender_and_level(plays: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Count plays, listeners and songs by gender and subscription level at the time of the play.

    A play counts once per distinct gender of its user, however many dimension rows repeat it.
    """
    genders = dim_user.select("user_id", "gender").distinct()
    user_plays = filter_not_null(plays, "user_id").select("user_id", "level", "song_id")
    return (
        lookup_join(user_plays, genders, "user_id")
        .groupBy("gender", "level")
        .agg(measures.plays(), measures.listeners(), measures.songs())
    )


def usage_by_calendar_period(plays: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners, sessions and songs by day, month, year and overall.

    A rollup with three distinct counts would expand every play into sixteen rows. Instead, each
    play is unpivoted into a user, a session and a song row. These are pre-aggregated by day, and
    only that smaller table is rolled up.
    """
    measure_cols = {
        "listeners": "user_id",
        "sessions": "session_id",
        "songs": "song_id",
    }
    member_ids = F.array(
        *(F.col(column).cast("string") for column in measure_cols.values())
    )
    daily_counts = (
        filter_not_null(plays, "start_ts")
        .select(
            F.col("start_ts").cast("date").alias("date"),
            F.posexplode(member_ids).alias("measure", "member"),
        )
        .groupBy("date", "measure", "member")
        .count()
        .withColumns(
            {"year": F.year("date"), "month": F.month("date"), "day": F.day("date")}
        )
    )
    period_cols = ["year", "month", "day"]
    grouping_sets = [
        ["measure", *period_cols[:depth]] for depth in range(len(period_cols) + 1)
    ]
    totals = daily_counts.groupingSets(grouping_sets, "measure", *period_cols).agg(
        F.sum("count").alias("plays"), F.count_distinct("member").alias("members")
    )
    # Ensure the grand total row exists even when there are no plays.
    placeholder_row = plays.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("measure")
    )
    grain = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("month"), "month")
        .when(F.isnotnull("year"), "year")
        .otherwise("all")
    )
    distinct_counts = (
        F.max(F.when(F.col("measure") == position, F.col("members"))).alias(name)
        for position, name in enumerate(measure_cols)
    )
    return (
        totals.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(grain.alias("grain"), *period_cols)
        .agg(F.max("plays").alias("plays"), *distinct_counts)
        .fillna(0, ["plays", *measure_cols])
    )


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return the listens started, peak concurrency and earliest peak time for each UTC date.

    A listen lasts for its song's length in whole seconds, even past midnight. Each contributes +1
    at its start and -1 at its end, so the running total of these deltas is the concurrency.
    """
    listens = logs.filter(
        is_listen()
        & is_valid_epoch_ms(F.col("ts"))
        & F.col("length").between(1, DAY_MS // 1000)
    ).distinct()
    deltas = materialize(
        listens.selectExpr(
            "stack(2, ts, 1, ts + floor(length) * 1000, -1) AS (ts, change)"
        )
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    timeline = Timeline([], "ts", slice_ms=10 * MINUTE_MS)
    earliest_peak = F.max(F.struct("running", (-F.col("ts")).alias("earliness")))
    return (
        timeline.with_running_total(deltas, F.col("change"), "running")
        .filter(F.col("starts") > 0)
        .groupBy(utc_date(F.col("ts")).alias("event_date"))
        .agg(F.sum("starts").alias("listens"), earliest_peak.alias("top"))
        .selectExpr(
            "event_date", "listens", "top.running AS peak", "-top.earliness AS peak_ts"
        )
    )

"""Session reports: summaries, durations, skip rates and song transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import user_number
from playmart.functions.times import is_valid_epoch_ms, utc_date, week_start
from playmart.operators.copies import with_dedup_weight
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_n_per_group
from playmart.operators.sets import filter_not_null
from playmart.operators.timelines import Timeline
from playmart.star.events import has_length, is_listen, transitions
from playmart.storage.scratch import materialize

# A listen counts as skipped if the next one starts before this fraction of the song has played.
SKIP_THRESHOLD = 0.5

DURATION_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def summarize_sessions(logs: DataFrame) -> DataFrame:
    """Return each session's user, duration, exit page, and event, listen and missing item counts.

    The player numbers a session's events from 0, so a gap in ``item_in_session`` indicates a
    missing event. Duplicate events are counted once.
    """
    item_index = F.when(F.col("item_in_session") >= 0, F.col("item_in_session"))
    expected_items = F.coalesce(F.max(item_index).cast("bigint") + 1, F.lit(0))
    return (
        with_dedup_weight(filter_not_null(logs, "session_id", "ts"))
        .groupBy("session_id")
        .agg(
            F.min(user_number(F.col("user_id"))).alias("user_id"),
            F.sum("weight").alias("events"),
            _sum_weight_if(is_listen()).alias("listens"),
            F.min("ts").alias("first_ts"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("duration_ms"),
            F.max(F.struct("ts", "item_in_session", "page"))["page"].alias("exit_page"),
            (expected_items - F.count_distinct(item_index)).alias("missing_items"),
        )
    )


def duration_quantiles(logs: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate session duration quantiles by the week in which sessions started.

    Each quantile is an actual session duration whose rank is off by at most ``relative_error``
    times the week's session count. Only small sketches are shuffled, avoiding a sort per week.
    """
    sessions = (
        filter_not_null(logs, "session_id")
        .filter(is_valid_epoch_ms(F.col("ts")))
        .groupBy("session_id")
        .agg(
            F.min("ts").alias("first_ts"), (F.max("ts") - F.min("ts")).alias("duration")
        )
    )
    quantiles = F.percentile_approx(
        "duration", list(DURATION_QUANTILES.values()), accuracy=int(1 / relative_error)
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)
    )
    return (
        sessions.groupBy(week_start(utc_date(F.col("first_ts"))).alias("week_start"))
        .agg(F.count("*").alias("sessions"), quantiles.alias("quantiles"))
        .select("week_start", "sessions", *quantile_cols)
    )


def skip_rates(logs: DataFrame) -> DataFrame:
    """Compute the skip rate for each logged artist and title.

    The log has no skip event, so skips are inferred from the start time of the next listen.
    Listens with no later listen in the same session are excluded.
    """
    weighted = with_dedup_weight(
        filter_not_null(logs, "session_id", "ts").filter(is_listen())
    )
    listens = materialize(
        weighted.select("session_id", "ts", "artist", "song", "length", "weight")
    )
    starts = listens.select("session_id", "ts").distinct()
    next_starts = filter_not_null(
        Timeline(["session_id"], "ts").with_next(starts, "ts", "next"), "next"
    )
    is_skipped = F.try_subtract("next", "ts") < F.col("length").cast("double") * (
        1000 * SKIP_THRESHOLD
    )
    return (
        lookup_join(
            filter_not_null(listens, "song").filter(has_length()),
            next_starts,
            ["session_id", "ts"],
        )
        .groupBy("artist", "song")
        .agg(
            F.sum("weight").alias("judged"), _sum_weight_if(is_skipped).alias("skipped")
        )
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )


def top_song_transitions(logs: DataFrame, places: int = 5) -> DataFrame:
    """Return each title's most frequent transitions to other titles, with their probabilities."""
    counts = materialize(
        transitions(logs, "song").toDF("song", "next_song", "transitions")
    )
    totals = counts.groupBy("song").agg(F.sum("transitions").alias("total"))
    probability = (F.col("transitions") / F.col("total")).alias("probability")
    return (
        top_n_per_group(counts, ["song"], [F.desc("transitions"), "next_song"], places)
        .join(totals, "song")
        .select("song", "place", "next_song", "transitions", probability)
    )


def _sum_weight_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))

"""Rank the most played titles over a sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import (
    HOUR_MS,
    is_valid_epoch_ms,
    period_number,
    whole_second,
)
from playmart.operators.numbering import top_n_per_group
from playmart.operators.sets import filter_not_null
from playmart.star.events import is_listen
from playmart.storage.layout import day_partition_value
from playmart.storage.warehouse import Draft, Warehouse, collect_day_partitions
from playmart.streaming.batches import publish_batches
from playmart.tables import Table, fields

TRENDING_TITLES = Table(
    "trending_titles",
    fields(window_start="timestamp_ntz", place="int", song="string", listens="bigint"),
    split_by="window_start",
)
# Partial listen counts from each micro-batch, by title and slide interval starting at ``ts``.
TITLE_LISTENS = Table(
    "title_listens", fields(ts="bigint", song="string", listens="bigint"), split_by="ts"
)

# Approximate maximum number of (window, title) groups aggregated per task.
TOTALS_PER_TASK = 500_000


def rank_trending_titles(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    window_hours: int = 24,
    step_hours: int = 6,
    places: int = 10,
) -> StreamingQuery:
    """Maintain each window's top titles in ``trending_titles``; windows align to UTC midnight.

    Each micro-batch appends its partial counts to ``title_listens`` and re-ranks only the days on
    which its windows start. Late events are therefore always counted, and executors hold no state.
    """
    if (
        step_hours < 1
        or 24 % step_hours
        or window_hours < step_hours
        or window_hours % step_hours
    ):
        raise ValueError("the step must divide both a day and the window")
    step = step_hours * HOUR_MS
    window_offsets = range(0, window_hours * HOUR_MS, step)

    def explode_time_offsets(df: DataFrame, offsets: range) -> DataFrame:
        return df.withColumn(
            "ts", F.explode(F.array(*(F.col("ts") + offset for offset in offsets)))
        )

    def assign_windows(df: DataFrame) -> DataFrame:
        return explode_time_offsets(df, range(0, -window_offsets.stop, -step))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_counts_df = draft.append(
            TITLE_LISTENS, _count_listens_per_step(batch, step)
        )
        window_starts_df = assign_windows(new_counts_df.select("ts").distinct())
        affected_days = collect_day_partitions(window_starts_df, TITLE_LISTENS.day())
        # Look ahead far enough to cover every window that starts on an affected day.
        lookahead_offsets = range(0, (window_hours + 24) * HOUR_MS, 24 * HOUR_MS)
        counts_df = draft.read(
            TITLE_LISTENS,
            collect_day_partitions(
                explode_time_offsets(window_starts_df, lookahead_offsets),
                TITLE_LISTENS.day(),
            ),
        )
        # Repartition by title before exploding each count into its windows.
        min_partitions = counts_df.count() * len(window_offsets) // TOTALS_PER_TASK + 1
        num_partitions = max(
            min_partitions, draft.spark.sparkContext.defaultParallelism
        )
        totals_df = (
            assign_windows(counts_df.repartition(num_partitions, "song"))
            .filter(day_partition_value(TITLE_LISTENS.day()).isin(affected_days))
            .groupBy(whole_second(F.col("ts")).alias("window_start"), "song")
            .agg(F.sum("listens").alias("listens"))
        )
        top_titles_df = top_n_per_group(
            totals_df, ["window_start"], [F.desc("listens"), "song"], places
        )
        draft.rewrite(TRENDING_TITLES, top_titles_df, affected_days)

    return publish_batches(events, warehouse, TRENDING_TITLES, process_batch, every)


def _count_listens_per_step(events: DataFrame, step: int) -> DataFrame:
    ts = F.col("ts")
    return (
        filter_not_null(events, "song")
        .filter(is_listen() & is_valid_epoch_ms(ts))
        .groupBy((period_number(ts, step) * step).alias("ts"), "song")
        .agg(F.count("*").alias("listens"))
    )

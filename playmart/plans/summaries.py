"""Incrementally maintain summary tables, rewriting only the day partitions with new plays.

Play ids increase monotonically, so each summary stores the last processed id as a high-water mark.
Rebuilding the fact table reassigns the ids, so the next merge recomputes the summary in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import filter_not_null
from playmart.plans.deliveries import get_max_play_id
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    collect_day_partitions,
)
from playmart.tables import FACT_SONGPLAYS, Table, fields

DAILY_ARTIST_PLAYS = Table(
    "daily_artist_plays",
    fields(play_date="date", artist_id="string", plays="bigint"),
    split_by="play_date",
)
DAILY_ARTIST_SKETCHES = Table(
    "daily_artist_listeners",
    fields(play_date="date", artist_id="string", listeners="binary"),
    split_by="play_date",
)

# 2**13 registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13

_GRAIN_COLUMNS = ["play_date", "artist_id"]


def daily_plays(plays: DataFrame) -> DataFrame:
    """Count plays per UTC date and artist."""
    return _aggregate_by_day_and_artist(plays, F.count("*").alias("plays"))


def daily_sketches(plays: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of listeners per UTC date and artist."""
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners")
    return _aggregate_by_day_and_artist(filter_not_null(plays, "user_id"), sketch)


# Maps each summary table to its aggregation function and the SQL expression that merges its rows.
SUMMARIES = {
    DAILY_ARTIST_PLAYS: (daily_plays, "sum(plays) AS plays"),
    DAILY_ARTIST_SKETCHES: (daily_sketches, "hll_union_agg(listeners) AS listeners"),
}


def merge_daily_plays(warehouse: Warehouse) -> DataFrame:
    """Update ``daily_artist_plays`` and return it with this run's new play counts in ``added``."""
    draft = warehouse.draft()
    increment = catch_up(draft, DAILY_ARTIST_PLAYS)
    summary = draft.publish().read(DAILY_ARTIST_PLAYS)
    return summary.join(
        increment.withColumnRenamed("plays", "added"), _GRAIN_COLUMNS, "left"
    ).fillna(0)


def merge_daily_sketches(warehouse: Warehouse) -> DataFrame:
    """Update ``daily_artist_listeners`` and return it."""
    draft = warehouse.draft()
    catch_up(draft, DAILY_ARTIST_SKETCHES)
    return draft.publish().read(DAILY_ARTIST_SKETCHES)


def catch_up(draft: Draft, table: Table) -> DataFrame:
    """Merge unprocessed plays into a summary table and return the aggregates of those plays."""
    aggregate_fn, merge_expr = SUMMARIES[table]
    merge_state = draft.note(table, "seen", {})
    if draft.has(FACT_SONGPLAYS) and merge_state.get("fact") == draft.identity(
        FACT_SONGPLAYS
    ):
        # Skip folders already merged. Also filter by id, as compaction moves old plays to new folders.
        last_id = merge_state["last_id"]
        candidate_plays = draft.read_unshared(
            FACT_SONGPLAYS,
            _get_last_merged_snapshot(draft.warehouse, table, merge_state),
        )
        plays = candidate_plays.filter(F.col("songplay_id") > last_id)
        increment = materialize(aggregate_fn(plays))
        rows_to_merge = draft.read(
            table, collect_day_partitions(increment, "play_date")
        ).unionByName(increment)
        draft.replace_days(
            table, rows_to_merge.groupBy(*_GRAIN_COLUMNS).agg(F.expr(merge_expr))
        )
    else:
        plays, last_id = draft.require(FACT_SONGPLAYS), 0
        increment = draft.replace(table, aggregate_fn(plays))
    merge_state = {
        "fact": draft.identity(FACT_SONGPLAYS),
        "version": draft.version,
        "last_id": max(last_id, get_max_play_id(plays)),
    }
    draft.set_note(table, "seen", merge_state)
    return increment


def recount(draft: Draft, table: Table, plays: DataFrame, days: set[str]) -> None:
    """Recompute the given day partitions from all their ``plays``, if the summary table exists."""
    if draft.has(table):
        merge_state = draft.note(table, "seen", {})
        if merge_state.get("fact") == draft.identity(FACT_SONGPLAYS):
            plays = plays.filter(F.col("songplay_id") <= merge_state["last_id"])
        draft.rewrite(table, SUMMARIES[table][0](plays), days)


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and ``period`` (``YYYY-MM`` or ``all``)."""
    month = F.substring(F.col("play_date").cast("string"), 1, len("YYYY-MM"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("artist_id", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"))
    )


def _aggregate_by_day_and_artist(plays: DataFrame, measure: Column) -> DataFrame:
    play_date = F.col("start_ts").cast("date").alias("play_date")
    return (
        filter_not_null(plays, "start_ts", "artist_id")
        .groupBy(play_date, "artist_id")
        .agg(measure)
    )


def _get_last_merged_snapshot(
    warehouse: Warehouse, table: Table, merge_state: dict
) -> Snapshot:
    """Return the latest snapshot known to contain only plays already merged into the summary.

    This is the version the last merge published, or its base version if another job published first.
    """
    base_version = merge_state["version"]
    retained_versions = warehouse.versions()
    if (
        base_version + 1 in retained_versions
        and warehouse.snapshot(base_version + 1).note(table, "seen") == merge_state
    ):
        return warehouse.snapshot(base_version + 1)
    return warehouse.snapshot(base_version if base_version in retained_versions else 0)

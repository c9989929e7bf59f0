"""Deduplicate streaming events, regardless of how far apart the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import utc_date
from playmart.plans.staging import append_deduplicated
from playmart.storage.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    collect_day_partitions,
)
from playmart.streaming.batches import publish_batches
from playmart.tables import STAGE_LOGS, Table, fields

DISTINCT_EVENTS = Table(
    "distinct_events",
    STAGE_LOGS.fields + fields(event_date="date"),
    split_by="event_date",
)


def keep_first_copies(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append events to ``distinct_events``, deduplicating on all columns.

    The output table also serves as the deduplication state. Duplicates share a timestamp, so each
    micro-batch is compared only with the partitions for its own event dates.
    """
    return publish_batches(
        events, warehouse, DISTINCT_EVENTS, _append_distinct_events, every
    )


def read_distinct_events(snapshot: Snapshot) -> DataFrame:
    """Read the deduplicated events with the ``stage_logs`` schema."""
    return snapshot.read(DISTINCT_EVENTS).drop("event_date")


def _append_distinct_events(draft: Draft, batch: DataFrame) -> None:
    events_df = batch.withColumn("event_date", utc_date(F.col("ts")))
    existing_df = draft.read(
        DISTINCT_EVENTS, collect_day_partitions(events_df, "event_date")
    )
    append_deduplicated(draft, DISTINCT_EVENTS, events_df, existing_df)

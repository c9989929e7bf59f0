"""Maintain the latest record for each user from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.versions import greatest_per_key
from playmart.star.canonical import USER_RECENCY, latest_users
from playmart.storage.warehouse import Draft, Warehouse
from playmart.streaming.batches import publish_batches
from playmart.tables import DIM_USER, Table, fields


def _combine(rows: DataFrame) -> DataFrame:
    return greatest_per_key(
        rows, "user_id", USER_RECENCY, F.sum("events").alias("events")
    )


LIVE_USERS = Table(
    "live_users",
    DIM_USER.fields + fields(last_ts="bigint", events="bigint"),
    primary_key="user_id",
    combine=_combine,
)


def track_users(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each user's latest attributes and event count into ``live_users``.

    Recency is based on event time, so a late event is counted but doesn't overwrite newer
    attributes. Each micro-batch writes rows only for the users it contains.
    """
    return publish_batches(events, warehouse, LIVE_USERS, _upsert, every)


def _upsert(draft: Draft, batch: DataFrame) -> None:
    draft.merge(LIVE_USERS, latest_users(batch))

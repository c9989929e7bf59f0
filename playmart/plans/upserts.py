"""Upsert deliveries into current-state tables with one row per user or song.

A merge writes only changed rows; see ``Draft.merge``. Each table is initialized from the staged
history and reinitialized whenever its staging table is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import unseen
from playmart.operators.versions import greatest_per_key, with_action
from playmart.plans.staging import accept_delivery
from playmart.sources.feeds import SONG_FEED, Feed
from playmart.star.canonical import USER_RECENCY, latest_users, canonical_songs
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Draft, Warehouse
from playmart.tables import DIM_SONG, DIM_USER, STAGE_LOGS, STAGE_SONGS, Table, fields

CURRENT_USERS = Table(
    "current_users",
    DIM_USER.fields + fields(last_ts="bigint"),
    primary_key="user_id",
    combine=partial(greatest_per_key, key="user_id", order=USER_RECENCY),
)
# ``revision`` is the sequence number of the merge that wrote the row.
CURRENT_SONGS = Table(
    "current_songs",
    DIM_SONG.fields + fields(revision="bigint"),
    primary_key="song_id",
    combine=partial(
        greatest_per_key, key="song_id", order=["revision", *DIM_SONG.columns[1:]]
    ),
)


def merge_user_delivery(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Upsert a log delivery into ``current_users``; return the table with each row's ``action``.

    A change to ``last_ts`` alone is not reported as an update.
    """
    draft = warehouse.draft()
    before = merge_users(draft, accept_delivery(draft, feed, raw).good)
    after = draft.publish().read(CURRENT_USERS)
    return with_action(after, before, "user_id", DIM_USER.columns[1:])


def merge_song_delivery(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Upsert a catalog delivery into ``current_songs``; return it with each row's ``action``."""
    draft = warehouse.draft()
    before = merge_songs(draft, accept_delivery(draft, SONG_FEED, raw).good)
    after = draft.publish().read(CURRENT_SONGS).drop("revision")
    return with_action(after, before, "song_id", DIM_SONG.columns[1:])


def merge_users(draft: Draft, events: DataFrame) -> DataFrame:
    """Upsert each user's latest event regardless of arrival order. Return the pre-merge table."""
    before = _read_or_initialize(draft, CURRENT_USERS, STAGE_LOGS, latest_users)
    recency = F.struct(*USER_RECENCY)
    stored_recency = before.select("user_id", recency.alias("stored"))
    should_upsert = F.isnull("stored") | (recency > F.col("stored"))
    draft.merge(
        CURRENT_USERS,
        latest_users(events)
        .join(stored_recency, "user_id", "left")
        .filter(should_upsert),
    )
    return before


def merge_songs(draft: Draft, records: DataFrame) -> DataFrame:
    """Upsert songs, overwriting all columns of matching rows. Return the pre-merge table."""

    def canonicalize_with_revision(songs: DataFrame, revision: int = 0) -> DataFrame:
        return canonical_songs(songs).withColumn("revision", F.lit(revision))

    before = _read_or_initialize(
        draft, CURRENT_SONGS, STAGE_SONGS, canonicalize_with_revision
    )
    revision = draft.note(CURRENT_SONGS, "revision", 0) + 1
    draft.set_note(CURRENT_SONGS, "revision", revision)
    incoming_songs = materialize(canonicalize_with_revision(records, revision))
    draft.merge(CURRENT_SONGS, unseen(incoming_songs, before, carried=["revision"]))
    return before


def _read_or_initialize(
    draft: Draft,
    table: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not draft.has(source) or draft.note(table, "source") != draft.identity(source):
        draft.replace(table, transform(draft.require(source)))
        draft.set_note(table, "source", draft.identity(source))
    return draft.read(table)

"""Find the songs users listened to shortly before upgrading to a paid subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import MINUTE_MS, period_number, utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null, unseen
from playmart.star.events import (
    CONFIRM_UPGRADE_PAGE,
    filter_dated_user_events,
    is_listen,
)
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Draft, Warehouse, collect_day_partitions
from playmart.streaming.batches import publish_batches
from playmart.tables import Table, fields

# Maximum time between a listen and a subsequent upgrade for the two to match.
LOOKBACK_MS = 30 * MINUTE_MS

LISTENS_BEFORE_UPGRADE = Table(
    "listens_before_upgrade",
    fields(user_id="int", upgrade_ts="bigint", listen_ts="bigint", song="string"),
)
# Join state: the distinct listens and upgrades seen so far. Upgrades have a null song.
LISTENS_AND_UPGRADES = Table(
    "listens_and_upgrades",
    fields(event_date="date", user_id="int", ts="bigint", song="string"),
    split_by="event_date",
)


def pair_listens_with_upgrades(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append listens from the 30 minutes before each upgrade to ``listens_before_upgrade``.

    A pair is written by the micro-batch in which its second event arrives, regardless of order or
    lateness. Duplicate events are ignored.
    """
    return publish_batches(
        events, warehouse, LISTENS_BEFORE_UPGRADE, _process_batch, every
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    ts = F.col("ts")
    incoming_df = materialize(
        filter_dated_user_events(batch)
        .filter(
            (is_listen() & F.isnotnull("song"))
            | (F.col("page") == CONFIRM_UPGRADE_PAGE)
        )
        .select(
            utc_date(ts).alias("event_date"),
            "user_id",
            "ts",
            F.when(is_listen(), F.col("song")).alias("song"),
        )
    )
    candidate_dates = F.explode(
        F.array(*(utc_date(ts + offset) for offset in (-LOOKBACK_MS, 0, LOOKBACK_MS)))
    )
    existing_df = draft.read(
        LISTENS_AND_UPGRADES,
        collect_day_partitions(incoming_df.select(candidate_dates.alias("day")), "day"),
    )
    new_df = draft.append(LISTENS_AND_UPGRADES, unseen(incoming_df, existing_df))
    pairs_df = _join_listens_to_upgrades(
        existing_df.unionByName(new_df), new_df
    ).unionByName(_join_listens_to_upgrades(new_df, existing_df))
    draft.append(LISTENS_BEFORE_UPGRADE, pairs_df)


def _join_listens_to_upgrades(
    listen_source_df: DataFrame, upgrade_source_df: DataFrame
) -> DataFrame:
    """Run a range join as an equi-join on each upgrade's current and previous 30-minute bucket."""
    time_bucket = period_number(F.col("ts"), LOOKBACK_MS)
    listens_df = filter_not_null(listen_source_df, "song").select(
        "user_id", time_bucket.alias("stretch"), F.col("ts").alias("listen_ts"), "song"
    )
    upgrades_df = upgrade_source_df.filter(F.isnull("song")).select(
        "user_id",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("stretch"),
        F.col("ts").alias("upgrade_ts"),
    )
    return lookup_join(listens_df, upgrades_df, ["user_id", "stretch"]).filter(
        (F.col("upgrade_ts") - F.col("listen_ts")).between(0, LOOKBACK_MS)
    )

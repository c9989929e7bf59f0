"""Build the five star schema tables from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import user_number
from playmart.operators.sizes import is_small
from playmart.session import run_concurrently
from playmart.star import dimensions, facts
from playmart.storage.warehouse import Draft, Snapshot, Warehouse
from playmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    Table,
    fields,
)

# Event counts per non-numeric user id: ids excluded from the user dimension, and ids on
# matched events, whose plays end up with a null user id.
SKIPPED_USER_IDS = Table("skipped_user_ids", fields(user_id="string", events="bigint"))
LOST_PLAY_USER_IDS = Table(
    "lost_play_user_ids", fields(user_id="string", events="bigint")
)


class InvalidUserIdError(ValueError):
    """Raised when a strict build encounters non-numeric user ids."""


def write_dim_song(draft: Draft, songs: DataFrame) -> DataFrame:
    return draft.replace(DIM_SONG, dimensions.dim_song(songs))


def write_dim_artist(draft: Draft, songs: DataFrame) -> DataFrame:
    return draft.replace(DIM_ARTIST, dimensions.dim_artist(songs))


def write_dim_time(draft: Draft, plays: DataFrame) -> DataFrame:
    return draft.replace(DIM_TIME, dimensions.dim_time(plays))


def write_dim_user(draft: Draft, logs: DataFrame, strict: bool = False) -> DataFrame:
    """Write the user dimension and report skipped ids, except ``''``, which means logged out."""
    skipped_counts = (
        _filter_invalid_user_ids(logs)
        .filter(F.col("user_id") != "")
        .groupBy("user_id")
        .count()
    )
    return run_concurrently(
        draft.spark,
        lambda: draft.replace(DIM_USER, dimensions.dim_user(logs)),
        lambda: _report_invalid_user_ids(
            draft, SKIPPED_USER_IDS, skipped_counts, strict
        ),
    )[0]


def write_fact(
    draft: Draft,
    logs: DataFrame,
    dim_song: DataFrame,
    strict: bool = False,
    dense_ids: bool = False,
) -> DataFrame:
    """Write the fact table and report its plays' invalid user ids, ignoring unmatched events.

    Args:
        strict: Fail if any play has a non-numeric user id.
        dense_ids: Assign consecutive play ids from 1 in time order, at the cost of a sort.
    """

    def write_plays() -> DataFrame:
        if not dense_ids and not is_small(logs):
            partitioned_plays = facts.plays_partitioned_by_time(logs, dim_song)
            draft.drop(FACT_SONGPLAYS)
            return draft.append(FACT_SONGPLAYS, partitioned_plays, in_ranges=True)
        plays = facts.plays_by_title(logs, dim_song)
        if dense_ids:
            plays = facts.with_dense_play_ids(plays)
        return draft.replace(FACT_SONGPLAYS, plays)

    return run_concurrently(
        draft.spark,
        write_plays,
        lambda: report_lost_users(draft, logs, dim_song, strict),
    )[0]


def report_lost_users(
    draft: Draft, logs: DataFrame, dim_song: DataFrame, strict: bool = False
) -> None:
    invalid_counts = _filter_invalid_user_ids(logs).groupBy("song", "user_id").count()
    matched = invalid_counts.join(facts.key_songs_by_title(dim_song), "song", "semi")
    _report_invalid_user_ids(
        draft, LOST_PLAY_USER_IDS, matched.groupBy("user_id").sum("count"), strict
    )


def write_star(
    draft: Draft,
    logs: DataFrame,
    songs: DataFrame,
    strict: bool = False,
    dense_ids: bool = False,
) -> None:
    """Write all five star schema tables into ``draft``.

    The fact table is built from the stored song dimension, and the time dimension from the stored
    fact table, so the title join runs once. The other two dimensions are written concurrently.
    """

    def write_songs_plays_and_times() -> None:
        dim_song = write_dim_song(draft, songs)
        write_dim_time(draft, write_fact(draft, logs, dim_song, strict, dense_ids))

    run_concurrently(
        draft.spark,
        write_songs_plays_and_times,
        lambda: write_dim_artist(draft, songs),
        lambda: write_dim_user(draft, logs, strict),
    )


def publish_star(
    warehouse: Warehouse,
    logs: DataFrame,
    songs: DataFrame,
    strict: bool = False,
    dense_ids: bool = False,
) -> Snapshot:
    """Atomically replace all five star schema tables. Until then, readers see the old version."""
    draft = warehouse.draft()
    write_star(draft, logs, songs, strict, dense_ids)
    return draft.publish()


def _filter_invalid_user_ids(logs: DataFrame) -> DataFrame:
    user_id = F.col("user_id")
    return logs.filter(user_id.isNotNull() & user_number(user_id).isNull())


def _report_invalid_user_ids(
    draft: Draft, table: Table, counts: DataFrame, strict: bool
) -> None:
    report = draft.replace(table, counts, ["user_id", "events"])
    if strict and (example := report.first()):
        raise InvalidUserIdError(
            f"{table.name}: {report.count()} user id(s) are not numbers, like {example.user_id!r}"
        )

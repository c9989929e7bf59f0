"""A single interface that gives reports all seven tables, whether stored or derived."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sizes import is_small
from playmart.sources.folders import DataFolder
from playmart.star import dimensions, facts
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Snapshot, Warehouse
from playmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    STAGE_LOGS,
    STAGE_SONGS,
    STAR_TABLES,
    Table,
)


class Star:
    """The staging and star schema tables. A star table that isn't stored is derived on first use.

    Args:
        read_table: Reads a staging table or one of the ``stored_tables``.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        stored_tables: Collection[Table] = (),
    ):
        self._read = read_table
        self._stored = stored_tables

    @classmethod
    def from_staging(cls, logs: DataFrame, songs: DataFrame) -> Star:
        return cls({STAGE_LOGS: logs, STAGE_SONGS: songs}.__getitem__)

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> Star:
        return cls(
            snapshot.require, [table for table in STAR_TABLES if snapshot.has(table)]
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Star:
        """Open the current snapshot if ``folder`` is a warehouse, or read it as a data folder."""
        snapshot = Warehouse(spark, folder).current()
        if snapshot.version:
            return cls.from_snapshot(snapshot)
        return cls(DataFolder(spark, folder).read)

    def table(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def for_several_passes(self, *columns: str) -> Star:
        """Return a ``Star`` for a job that repeatedly reads only these ``columns`` of ``plays``.

        Plays derived from a large log are materialized once to avoid recomputing them.
        """
        if FACT_SONGPLAYS in self._stored or is_small(self.plays):
            return self
        star = Star(self._read, self._stored)
        star.plays = materialize(self.plays.select(*columns))
        return star

    @cached_property
    def stage_logs(self) -> DataFrame:
        return self._read(STAGE_LOGS)

    @cached_property
    def stage_songs(self) -> DataFrame:
        return self._read(STAGE_SONGS)

    @cached_property
    def dim_song(self) -> DataFrame:
        return self._stored_or(DIM_SONG, lambda: dimensions.dim_song(self.stage_songs))

    @cached_property
    def dim_artist(self) -> DataFrame:
        return self._stored_or(
            DIM_ARTIST, lambda: dimensions.dim_artist(self.stage_songs)
        )

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._stored_or(DIM_USER, lambda: dimensions.dim_user(self.stage_logs))

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._stored_or(DIM_TIME, lambda: dimensions.dim_time(self.plays))

    @cached_property
    def plays(self) -> DataFrame:
        """The fact rows. They include ``songplay_id`` only if the fact table is stored."""
        return self._stored_or(
            FACT_SONGPLAYS, lambda: facts.plays_by_title(self.stage_logs, self.dim_song)
        )

    @cached_property
    def fact_songplays(self) -> DataFrame:
        """The plays with ids. Generated ids are unique, but nondeterministic until written.

        Jobs that shuffle the fact table should start from ``plays`` and call ``with_play_ids`` last.
        """
        return facts.with_play_ids(self.plays)

    def _stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._read(table) if table in self._stored else derive()

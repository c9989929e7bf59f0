"""Warehouse table definitions. All jobs use these schemas instead of inferring them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import key_date, utc_date


class Field(NamedTuple):
    """A column definition: name, Spark SQL type and, for bounded text, width in UTF-8 bytes."""

    name: str
    type: str
    width: int | None = None


def fields(**types: str) -> tuple[Field, ...]:
    """Define columns without a width limit, in keyword argument order."""
    return tuple(Field(name, sql_type) for name, sql_type in types.items())


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a warehouse table.

    Attributes:
        primary_key: Declared but not enforced; the key audit reports violations.
        generated_key: Whether to generate a surrogate key for rows written without a primary key.
        sort_key: Column each file is sorted by. Files from one write have non-overlapping ranges.
        distributed_by: Column used for hash bucketing, which is recorded in the catalog.
        split_by: Column used to partition by UTC day, so each day can be read or overwritten
            independently. It holds a date, timestamp, time key or epoch milliseconds.
        combine: For merge-on-read tables, reduces any set of change records to one row per key.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    generated_key: bool = False
    sort_key: str | None = None
    distributed_by: str | None = None
    split_by: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def type_of(self, column: str) -> str:
        return self.fields[self.columns.index(column)].type

    def day(self) -> Column:
        """Return the partition date expression of a partitioned table; null for undated rows."""
        to_date = {"bigint": utc_date, "string": key_date}.get(
            self.type_of(self.split_by)
        )
        return (
            to_date(F.col(self.split_by))
            if to_date
            else F.col(self.split_by).cast("date")
        )

    def extended(self, **types: str) -> Table:
        """Return a copy of this table definition with additional columns."""
        return replace(self, fields=self.fields + fields(**types))

    def conform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Reorder and cast the columns of ``df`` to match this table's schema.

        Columns are matched by name, and extra columns are dropped. If ``columns`` is given, they
        are matched by position in that list, as in ``INSERT INTO t (a, b)``, and the table's
        unlisted columns are set to null.
        """
        if columns is None:
            columns = self.columns
        elif unknown_columns := sorted(set(columns) - set(self.columns)):
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        else:
            df = df.toDF(*columns)
        source_exprs = {name: f"`{name}`" for name in columns}
        return df.selectExpr(
            *(
                f"CAST({source_exprs.get(f.name, 'NULL')} AS {f.type}) AS `{f.name}`"
                for f in self.fields
            )
        )


STAGE_LOGS = Table(
    "stage_logs",
    (
        Field("artist", "string", 255),
        Field("auth", "string", 60),
        Field("first_name", "string", 255),
        Field("gender", "string", 2),
        Field("item_in_session", "int"),
        Field("last_name", "string", 255),
        Field("length", "float"),
        Field("level", "string", 60),
        Field("location", "string", 255),
        Field("method", "string", 5),
        Field("page", "string", 255),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        Field("song", "string", 255),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("user_agent", "string", 2048),
        Field("user_id", "string", 60),
    ),
    split_by="ts",
)

STAGE_SONGS = Table(
    "stage_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", "string", 60),
        Field("artist_latitude", "float"),
        Field("artist_longitude", "float"),
        Field("artist_location", "string", 255),
        Field("artist_name", "string", 255),
        Field("song_id", "string", 60),
        Field("title", "string", 1024),
        Field("duration", "decimal(18,0)"),
        Field("year", "int"),
    ),
)

FACT_SONGPLAYS = Table(
    "fact_songplays",
    fields(
        songplay_id="bigint",
        time_id="string",
        start_ts="timestamp_ntz",
        user_id="int",
        level="string",
        song_id="string",
        artist_id="string",
        session_id="bigint",
        location="string",
        user_agent="string",
    ),
    primary_key="songplay_id",
    generated_key=True,
    sort_key="time_id",
    split_by="time_id",
)

DIM_USER = Table(
    "dim_user",
    fields(
        user_id="int",
        first_name="string",
        last_name="string",
        gender="string",
        level="string",
    ),
    primary_key="user_id",
    sort_key="user_id",
)

DIM_SONG = Table(
    "dim_song",
    fields(
        song_id="string",
        title="string",
        artist_id="string",
        year="int",
        duration="decimal(18,0)",
    ),
    primary_key="song_id",
    distributed_by="song_id",
)

DIM_ARTIST = Table(
    "dim_artist",
    fields(
        artist_id="string",
        name="string",
        location="string",
        latitude="double",
        longitude="double",
    ),
    primary_key="artist_id",
    distributed_by="artist_id",
)

DIM_TIME = Table(
    "dim_time",
    fields(
        time_id="string",
        hour="int",
        day="int",
        week="int",
        month="int",
        year="int",
        weekday="boolean",
    ),
    sort_key="time_id",
    split_by="time_id",
)

_REJECT_FIELDS = fields(
    source="string",
    file_path="string",
    raw_text="string",
    reason="string",
    column_name="string",
)
REJECTED_LOGS = Table("rejected_logs", _REJECT_FIELDS)
REJECTED_SONGS = Table("rejected_songs", _REJECT_FIELDS)

STAGING_TABLES = (STAGE_LOGS, STAGE_SONGS)
DIMENSIONS = (DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME)
STAR_TABLES = (FACT_SONGPLAYS, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)

# Join key between the fact table and each dimension; the column name is the same on both sides.
JOIN_KEYS = {
    DIM_USER: "user_id",
    DIM_SONG: "song_id",
    DIM_ARTIST: "artist_id",
    DIM_TIME: "time_id",
}

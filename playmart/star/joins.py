"""Join the fact table to its dimensions without fan-out from duplicate dimension keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_parts, is_weekend
from playmart.operators.joins import lookup_joins
from playmart.operators.sets import filter_not_null, union_all
from playmart.operators.sizes import fits_broadcast, is_small
from playmart.operators.versions import least_per_key
from playmart.star.facts import with_play_ids
from playmart.star.model import Star
from playmart.storage.scratch import materialize
from playmart.tables import DIM_ARTIST, DIM_SONG, DIM_USER, JOIN_KEYS, Table, fields

WIDE_SONGPLAYS = Table(
    "wide_songplays",
    fields(
        songplay_id="bigint",
        start_ts="timestamp_ntz",
        user_id="int",
        first_name="string",
        last_name="string",
        gender="string",
        level="string",
        song_id="string",
        title="string",
        duration="decimal(18,0)",
        artist_id="string",
        artist_name="string",
        year="int",
        month="int",
        hour="int",
        weekday="boolean",
    ),
)


def resolved_plays(star: Star) -> DataFrame:
    """Return the id and four foreign keys of each play that matches all of its dimensions.

    Equivalent to ``SELECT DISTINCT`` over the four inner joins, but avoids running them: the time
    dimension alone would square the row count for each second. Small dimensions are semi-joined.
    For large ones, a single pass finds the orphan keys. There are usually few or none, so the
    anti join that removes their plays rarely needs a shuffle.
    """
    join_keys = list(JOIN_KEYS.values())
    star = star.for_several_passes("start_ts", *join_keys)
    plays = filter_not_null(star.plays, *join_keys)
    dim_keys = {
        key: star.table(dimension).select(key) for dimension, key in JOIN_KEYS.items()
    }
    large_dims = (
        {}
        if is_small(plays)
        else {k: v for k, v in dim_keys.items() if not fits_broadcast(v)}
    )
    small_dims = {
        key: df.distinct() for key, df in dim_keys.items() if key not in large_dims
    }
    if large_dims:
        plays = lookup_joins(plays, _find_orphan_keys(plays, large_dims), "anti")
    return with_play_ids(lookup_joins(plays, small_dims, "semi")).select(
        "songplay_id", *join_keys
    )


def _find_orphan_keys(
    plays: DataFrame, dim_keys: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Map each key with orphans to its values in ``plays`` that are missing from ``dim_keys``."""

    def unpivot_keys(df: DataFrame, in_dimension: bool) -> DataFrame:
        stack_args = ", ".join(f"'{key}', string({key})" for key in df.columns)
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (name, value)"
        return df.selectExpr(stack_expr, f"{in_dimension} AS known")

    orphan_keys = materialize(
        union_all(
            [
                unpivot_keys(plays.select(*dim_keys), False),
                *(unpivot_keys(v, True) for v in dim_keys.values()),
            ]
        )
        .groupBy("name", "value")
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
    )
    return {
        key: orphan_keys.filter(F.col("name") == key).select(
            F.col("value").try_cast(plays.schema[key].dataType).alias(key)
        )
        for (key,) in orphan_keys.select("name").distinct().collect()
    }


def wide_plays(star: Star) -> DataFrame:
    """Return one row per resolved play, with its user, song, artist and calendar attributes.

    Dimensions are deduplicated to the lowest-sorting row per key. Calendar attributes are derived
    from ``start_ts`` with the time dimension's logic, which avoids joining two fact-sized tables.
    """
    attributes = {
        DIM_USER: ["first_name", "last_name", "gender"],
        DIM_SONG: ["title", "duration"],
        DIM_ARTIST: [F.col("name").alias("artist_name")],
    }
    lookups = {}
    for dimension, columns in attributes.items():
        key, *sort_columns = dimension.columns
        lookups[key] = least_per_key(star.table(dimension), key, sort_columns).select(
            key, *columns
        )
    joined = lookup_joins(
        filter_not_null(star.plays, *JOIN_KEYS.values()), lookups, "inner"
    )
    start_ts = F.col("start_ts")
    with_calendar = joined.select(
        "*", *calendar_parts(start_ts), is_weekend(start_ts).alias("weekday")
    )
    return WIDE_SONGPLAYS.conform(with_play_ids(with_calendar))

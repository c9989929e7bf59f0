"""Filters and transformations of the staged event log that are shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import user_number
from playmart.functions.times import is_valid_epoch_ms, whole_second
from playmart.operators.joins import find_hot_keys
from playmart.operators.numbering import with_lead_columns
from playmart.operators.sets import filter_not_null

# Values of the log's page and level columns.
LISTEN_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
CONFIRM_UPGRADE_PAGE = "Confirm Upgrade"
FREE_LEVEL = "free"
PAID_LEVEL = "paid"


def is_listen() -> Column:
    """Check whether the event is the start of a song. Other pages can also reference a song."""
    return F.col("page") == LISTEN_PAGE


def has_length() -> Column:
    """Check whether the event's song length is finite and positive."""
    return (F.col("length") > 0) & (F.col("length") < float("inf"))


def filter_user_events(logs: DataFrame) -> DataFrame:
    """Return events with a valid user, with ``user_id`` parsed as a number."""
    parsed = logs.withColumn("user_id", user_number(F.col("user_id")))
    return parsed.filter(F.col("user_id").isNotNull())


def filter_dated_user_events(logs: DataFrame) -> DataFrame:
    """Return events with a valid user and timestamp, adding ``event_date`` derived as for plays."""
    return (
        filter_user_events(logs)
        .filter(is_valid_epoch_ms(F.col("ts")))
        .withColumn("event_date", whole_second(F.col("ts")).cast("date"))
    )


def with_next_listens(
    logs: DataFrame, column: str, *lead_names: str, counted_in: DataFrame | None = None
) -> DataFrame:
    """Return each listen's ``column`` and its lead values in the session, named ``lead_names``.

    Listens are ordered by timestamp, item number and value within each session, and deduplicated
    on those three columns. Null values are skipped. Requires one shuffle, unless a session is too
    large for a single task.

    Args:
        counted_in: A DataFrame used for skew detection. It should be cheaper to compute than
            ``logs`` and have at least as many rows per session.
    """
    sort_columns = ["ts", "item_in_session", column]
    sort_order = [F.asc_nulls_last(name) for name in sort_columns]
    listens = filter_not_null(logs, "session_id", "ts", column).filter(is_listen())
    listens = listens.select("session_id", *sort_columns)
    sessions = (
        listens if counted_in is None else filter_not_null(counted_in, "session_id")
    )
    if find_hot_keys(sessions.select("session_id"), ["session_id"]) is not None:
        with_leads = with_lead_columns(
            listens.distinct(), "session_id", sort_order, column, lead_names
        )
        return with_leads.select(column, *lead_names)

    window = Window.partitionBy("session_id").orderBy(*sort_order)
    previous_row = F.struct(
        *(F.lag(name).over(window).alias(name) for name in sort_columns)
    )
    lead_columns = (
        F.lead(column, n).over(window).alias(name)
        for n, name in enumerate(lead_names, 1)
    )
    return (
        listens.withColumn("_repeat", F.struct(*sort_columns).eqNullSafe(previous_row))
        .filter(~F.col("_repeat"))
        .select(column, *lead_columns)
    )


def transitions(logs: DataFrame, column: str) -> DataFrame:
    """Count transitions between different values of ``column`` in consecutive listens.

    Returns ``source``, ``target`` and ``weight``.
    """
    return (
        with_next_listens(logs, column, "target")
        .withColumnRenamed(column, "source")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )

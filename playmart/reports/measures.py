"""Aggregate expressions over plays, with the standard aliases shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plays() -> Column:
    return F.count("*").alias("plays")


def listeners() -> Column:
    return F.count_distinct("user_id").alias("listeners")


def sessions() -> Column:
    return F.count_distinct("session_id").alias("sessions")


def songs() -> Column:
    return F.count_distinct("song_id").alias("songs")

"""Column expressions for parsing and normalizing text fields in logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_number(user_id: Column) -> Column:
    """Cast a user id of ASCII digits to int (``'07'`` is 7); null on other input or overflow.

    It never raises, so Spark can safely push it below a join or filter that removes invalid ids.
    """
    return F.when(user_id.rlike(r"\A[0-9]+\z"), user_id.try_cast("int"))


def fold(text: Column) -> Column:
    """Trim spaces and lowercase the text, preserving accents and Unicode normalization form."""
    return F.lower(F.trim(text))


def platform(user_agent: Column) -> Column:
    """Extract the lowercased letters after a user agent's first ``(``, or ``unknown``."""
    platform_name = F.regexp_extract(user_agent, r"\A[^(]*+\(([A-Za-z]+)", 1)
    return F.coalesce(F.lower(F.nullif(platform_name, F.lit(""))), F.lit("unknown"))

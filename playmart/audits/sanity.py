"""Post-build sanity checks that the star tables are populated, plausible and joinable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import union_all
from playmart.star.joins import resolved_plays
from playmart.star.model import Star
from playmart.tables import STAR_TABLES, Table, fields

PREVIEW_ROWS = 5

_CHECKS_TABLE = Table(
    "sanity_checks",
    fields(kind="string", subject="string", row_count="bigint", row_json="string"),
)


def count_check(subject: str, df: DataFrame) -> DataFrame:
    """Return a single-row check result with the row count of ``df``."""
    count_df = df.agg(F.lit("count"), F.lit(subject), F.count("*"))
    return _CHECKS_TABLE.conform(count_df, ["kind", "subject", "row_count"])


def preview_check(subject: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary rows as JSON, so different schemas can share one result."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    preview_df = df.limit(limit).select(F.lit("preview"), F.lit(subject), row_json)
    return _CHECKS_TABLE.conform(preview_df, ["kind", "subject", "row_json"])


def run_sanity_checks(star: Star) -> DataFrame:
    """Run eleven checks: a count and a preview of each table, and a preview of the star join."""
    counts = [count_check(table.name, star.table(table)) for table in STAR_TABLES]
    previews = [preview_check(table.name, star.table(table)) for table in STAR_TABLES]
    return union_all(
        [*counts, *previews, preview_check("star_join", resolved_plays(star))]
    )

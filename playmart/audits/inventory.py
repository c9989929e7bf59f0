"""Row counts, schemas and column profiles of the stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sets import union_all
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces
from playmart.storage.warehouse import Snapshot
from playmart.tables import (
    REJECTED_LOGS,
    REJECTED_SONGS,
    STAGE_LOGS,
    STAGE_SONGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)


def summarize_star_tables(star: Star) -> DataFrame:
    """Count rows, distinct first-column values and nulls across all columns per star table."""

    def summarize_table(table: Table) -> DataFrame:
        nulls_per_row = F.expr(
            " + ".join(f"int(`{name}` IS NULL)" for name in table.columns)
        )
        null_values = F.coalesce(F.sum(nulls_per_row), F.lit(0)).alias("null_values")
        return _size(table, star.table(table), table.columns[0], null_values)

    return union_all(summarize_table(table) for table in STAR_TABLES)


def summarize_warehouse(
    snapshot: Snapshot, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count rows, distinct keys and records ``rejected`` on load for each stored table."""
    key_columns = {STAGE_LOGS: "session_id", STAGE_SONGS: "song_id"}
    quarantines = {STAGE_LOGS: REJECTED_LOGS, STAGE_SONGS: REJECTED_SONGS}

    def summarize_table(table: Table) -> DataFrame:
        rejected_count = (
            snapshot.read(quarantines[table]).count() if table in quarantines else 0
        )
        rejected = F.lit(rejected_count).cast("bigint").alias("rejected")
        return _size(
            table,
            snapshot.read(table),
            key_columns.get(table, table.columns[0]),
            rejected,
        )

    return union_all(summarize_table(table) for table in tables)


def summarize_table_growth(
    before: Snapshot, after: Snapshot, *summary_tables: Table
) -> DataFrame:
    """Return ``summarize_warehouse`` for ``after``, with the net rows ``added`` or ``removed``.

    ``plays`` is the total play count for summary tables with that column, and null otherwise.
    """

    def count_rows_before(table: Table) -> DataFrame:
        return before.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS before"
        )

    tables = [*WAREHOUSE_TABLES, *summary_tables]
    plays = F.lit(None).cast("bigint")
    for table in (table for table in summary_tables if "plays" in table.columns):
        total_plays = after.read(table).agg(F.sum("plays")).first()[0] or 0
        plays = F.when(F.col("table_name") == table.name, total_plays).otherwise(plays)
    row_delta = F.col("row_count") - F.col("before")
    return (
        summarize_warehouse(after, tables)
        .join(union_all(map(count_rows_before, tables)), "table_name")
        .withColumns({"added": row_delta, "removed": -row_delta, "plays": plays})
        .drop("before")
    )


def list_catalog_columns(spark: SparkSession, namespaces: Namespaces) -> DataFrame:
    """List the catalog columns of the seven warehouse tables, with each table's row count."""

    def describe_columns(table: Table) -> DataFrame:
        table_df = spark.table(namespaces.name_of(table))
        stack_args = ", ".join(
            f"{ordinal}, '{name}', '{sql_type}'"
            for ordinal, (name, sql_type) in enumerate(table_df.dtypes, start=1)
        )
        return table_df.agg(F.count("*").alias("row_count")).selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(table_df.columns)}, {stack_args}) AS (ordinal, column_name, data_type)",
            "row_count",
        )

    return union_all(describe_columns(table) for table in WAREHOUSE_TABLES)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty count and width for strings.

    An all-null column suggests a misspelled mapping; ``max_bytes`` near a declared width warns of
    future load failures. The table is scanned once and unpivoted into (column, value) pairs, which
    are partially aggregated before the shuffle, so low-cardinality columns are cheap.
    """
    string_indices = [
        i for i, (_, sql_type) in enumerate(df.dtypes) if sql_type == "string"
    ]
    # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
    cast_exprs = [
        f"string(`{name}`{' + 0' if sql_type in ('float', 'double') else ''})"
        for name, sql_type in df.dtypes
    ]
    value_counts = (
        df.selectExpr(
            f"posexplode(array({', '.join(cast_exprs)})) AS (position, value)"
        )
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS position", "string(NULL) AS value", "0L AS count"
    )
    value = F.col("value")
    count = F.col("count")
    is_string = F.col("position").isin(string_indices)
    return (
        value_counts.unionByName(placeholders)
        .groupBy("position")
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(is_string, F.sum(F.when(value == "", count).otherwise(0))).alias(
                "empty_count"
            ),
            F.when(is_string, F.max(F.octet_length(value))).alias("max_bytes"),
        )
        .drop("position")
    )


def _size(table: Table, df: DataFrame, key: str, extra_metric: Column) -> DataFrame:
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        extra_metric,
    )

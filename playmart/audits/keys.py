"""Audits of the star schema's key constraints, which are declared but not enforced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, lookup_joins
from playmart.star.model import Star
from playmart.storage.scratch import materialize
from playmart.tables import JOIN_KEYS, Table


def find_key_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return each null or duplicate primary key and the columns with conflicting values.

    The key column is aggregated on its own first. Other columns are compared only for invalid
    keys, so a valid table costs a single shuffle of just the key column.
    """
    key = table.primary_key
    # Wrap the key in a struct to make the join null-safe.
    keyed_df = df.withColumn("_key", F.struct(key))
    invalid_keys = materialize(
        df.groupBy(key)
        .count()
        .filter((F.col("count") > 1) | F.isnull(key))
        .select(F.struct(key).alias("_key"))
    )
    conflicts = [
        F.when(_has_multiple_values(name), name)
        for name in table.columns
        if name != key
    ]
    return (
        lookup_join(keyed_df, invalid_keys, "_key", "semi")
        .groupBy(key)
        .agg(
            F.lit(table.name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.count("*").alias("row_count"),
            F.concat_ws(",", *conflicts).alias("conflicts"),
        )
        .drop(key)
    )


def audit_join_cardinality(star: Star) -> DataFrame:
    """Count plays with zero, one or many matches per dimension; ``all`` is the full star join.

    ``joined_rows`` is the row count an inner join would produce. It is derived from per-key
    dimension row counts without running that join, and is null if it overflows a bigint.
    """
    star = star.for_several_passes("start_ts", *JOIN_KEYS.values())
    rows_per_key = {
        key: star.table(dimension).groupBy(key).agg(F.count("*").alias(dimension.name))
        for dimension, key in JOIN_KEYS.items()
    }
    joined_df = lookup_joins(star.plays.select(*rows_per_key), rows_per_key, "left")
    dimension_names = [dimension.name for dimension in JOIN_KEYS]
    total_fanout = F.expr(" * ".join(["CAST(1 AS decimal(38,0))", *dimension_names]))
    match_counts = (
        joined_df.select(*dimension_names).fillna(0).withColumn("all", total_fanout)
    )

    def build_join_stats(name: str) -> Column:
        match_count = F.col(name)
        return F.struct(
            F.lit(name).alias("dimension"),
            F.count_if(match_count == 0).alias("unresolved"),
            F.count_if(match_count == 1).alias("matched_once"),
            F.count_if(match_count > 1).alias("matched_many"),
            F.coalesce(F.sum(match_count), F.lit(0))
            .try_cast("bigint")
            .alias("joined_rows"),
        )

    join_stats = F.array(*map(build_join_stats, [*dimension_names, "all"])).alias(
        "effects"
    )
    return match_counts.agg(join_stats).select(F.inline("effects"))


def _has_multiple_values(column: str) -> Column:
    """Check whether a column has multiple values within a group, counting null as a value."""
    return F.expr(
        f"min(`{column}`) != max(`{column}`) OR count(`{column}`) NOT IN (0, count(*))"
    )

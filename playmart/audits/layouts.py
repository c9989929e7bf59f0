"""Checks that star table files follow their declared bucketing or sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_unique_key
from playmart.operators.sets import union_all
from playmart.storage.layout import bucket_id
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Snapshot
from playmart.tables import STAR_TABLES, Table


def build_layout_report(snapshot: Snapshot) -> DataFrame:
    """Report each star table's ``layout``, layout key, row count, key range and ``misplaced_rows``.

    In a distributed table, a row is misplaced if it is in the wrong bucket for its key. In a sorted
    table, it is misplaced if a greater key precedes it in its file, or if its file starts inside
    the key range of another file from the same write.
    """
    return union_all(_summarize_table_layout(snapshot, table) for table in STAR_TABLES)


def _summarize_table_layout(snapshot: Snapshot, table: Table) -> DataFrame:
    key = table.sort_key or table.distributed_by
    rows = snapshot.read(table)
    metadata_exprs = (
        ["_metadata.file_path", "_metadata.row_index"]
        if snapshot.paths(table)
        else ["''", "0"]
    )
    rows = rows.selectExpr(key, *metadata_exprs).toDF(key, "file", "row")
    if table.sort_key:
        file_stats = _audit_file_sort_order(rows, key)
    else:
        actual_bucket = F.regexp_extract("file", r"_([0-9]+)\.[^/]*\z", 1).try_cast(
            "int"
        )
        expected_bucket = bucket_id(table, snapshot.note(table, "buckets", 1))
        file_stats = _per_file(rows, key, ~actual_bucket.eqNullSafe(expected_bucket))

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return file_stats.agg(
        F.lit(table.name).alias("table_name"),
        F.lit("sorted" if table.sort_key else "distributed").alias("layout"),
        F.lit(key).alias("layout_key"),
        sum_or_zero("row_count"),
        sum_or_zero("null_keys"),
        F.min("least").cast("string").alias("min_key"),
        F.max("greatest").cast("string").alias("max_key"),
        sum_or_zero("misplaced_rows"),
    )


def _audit_file_sort_order(rows: DataFrame, key: str) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("row")
    write_dir = F.regexp_replace("file", r"(/[^/=]+=[^/]*)?/[^/]*\z", "")
    write_window = Window.partitionBy(write_dir).orderBy("least", "greatest")
    preceding_max = F.max("greatest").over(
        write_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_row_count = F.when(F.col("least") < preceding_max, F.col("row_count"))
    # File paths are much longer than keys, so replace them with numeric ids before sorting.
    file_ids = materialize(with_unique_key(rows.select("file").distinct(), "number"))
    indexed_df = lookup_join(rows, file_ids, "file").selectExpr(
        key, "number AS file", "row"
    )
    stats_by_id = _per_file(indexed_df, key, F.col(key) < F.max(key).over(file_window))
    file_stats = stats_by_id.withColumnRenamed("file", "number").join(
        file_ids, "number"
    )
    return file_stats.withColumn(
        "misplaced_rows", F.coalesce(overlap_row_count, "misplaced_rows")
    )


def _per_file(rows: DataFrame, key: str, is_misplaced: Column) -> DataFrame:
    return (
        rows.withColumn("misplaced", is_misplaced)
        .groupBy("file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(key)).alias("null_keys"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
            F.count_if("misplaced").alias("misplaced_rows"),
        )
    )

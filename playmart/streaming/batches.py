"""Write a stream to a warehouse, committing one version per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.sources.raw import create_file_stream_reader
from playmart.storage.progress import checkpoint_path
from playmart.storage.scratch import short_lived_intermediates
from playmart.storage.warehouse import Draft, Warehouse
from playmart.tables import STAGE_LOGS, Table


class LostCheckpointError(RuntimeError):
    """A stream's checkpoint does not match the current contents of its target table."""


def watch_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staged log events from the Parquet files that arrive under ``folder``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(STAGE_LOGS.schema)
        .parquet(folder)
    )


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``table`` by calling ``process_batch`` on a draft per micro-batch.

    The batch ID is committed with its changes, which makes writes idempotent. On restart, Spark
    replays the last batch it hadn't checkpointed; it is skipped if the warehouse already has it.

    Args:
        every: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
            available input and stops, which suits a scheduled job.
    """
    checkpoint = checkpoint_path(warehouse.current(), table)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if checkpoint_path(draft, table) != checkpoint:
            raise LostCheckpointError(f"{table.name} was reset; start its stream again")
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if draft.note(table, "stream_id", query_id) != query_id:
            raise LostCheckpointError(
                f"{table.name} was written under another checkpoint"
            )
        if batch_id <= draft.note(table, "last_batch", -1):
            return
        with short_lived_intermediates():
            process_batch(draft, batch)
        draft.set_note(table, "stream_id", query_id)
        draft.set_note(table, "last_batch", batch_id)
        draft.publish()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )

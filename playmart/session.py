"""Spark session configuration for the CLI, and helpers for running work in any session."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and cleanup settings only; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables are partitioned by day, and one task per partition costs more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # These two features only add fixed overhead to every step.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "playmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and sizing to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure. Each
    runs in a copy of the caller's context, so it inherits the scope for intermediate data.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

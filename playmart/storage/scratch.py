"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.storage import files

_CLEANUP_SCOPE: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="playmart-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/playmart/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder shared by all executors and return its path.

    It is deleted when the application or the enclosing ``short_lived_intermediates`` block exits.
    """
    return _create_scratch_folder(spark).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    This truncates lineage, survives executor loss and fixes the values of nondeterministic
    expressions. Unlike a checkpoint, the result is columnar and has a known size, so later steps
    can prune it and decide whether to broadcast it. See ``create_temporary_folder`` for when the
    files are deleted.
    """
    return _stored(df, create_temporary_folder(df.sparkSession))


class IterationMaterializer:
    """Materializes the result of each iteration, keeping only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: files.TemporaryFolder | None = None

    def run(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step(*args)``, then delete its intermediates and the previous result."""
        previous_folder, self._latest = self._latest, _create_scratch_folder(
            self._spark
        )
        with short_lived_intermediates():
            materialized = _stored(step(*args), self._latest.path)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete data materialized in the block on exit. Intended for jobs that run indefinitely."""
    with ExitStack() as scope:
        scope.callback(_CLEANUP_SCOPE.reset, _CLEANUP_SCOPE.set(scope))
        yield


def _create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(
        spark, f"{get_checkpoint_folder(spark)}/playmart/steps"
    )
    if (scope := _CLEANUP_SCOPE.get()) is not None:
        scope.callback(folder.remove)
    return folder


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

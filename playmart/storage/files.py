"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Rename can overwrite on some file systems, so serialize check-then-rename across threads.
_RENAME_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_subtrees(
    spark: SparkSession, folder: str, max_files: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(path, file_count)`` for subtrees and single files that together cover ``folder``.

    Folders with more than ``max_files`` files are split recursively, skipping entries that Spark
    treats as hidden. Entries are iterated lazily to avoid holding the full listing in memory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_count = fs.getContentSummary(hadoop_path).getFileCount()
    if file_count <= max_files:
        yield folder, file_count
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        path = entry.getPath().toString()
        if not path.rpartition("/")[2].startswith(("_", ".")):
            yield from (
                iter_subtrees(spark, path, max_files)
                if entry.isDirectory()
                else [(path, 1)]
            )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder in ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._created = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        created = not fs.exists(target_path) and fs.rename(temp_path, target_path)
    if not created:
        fs.delete(temp_path, False)
        raise FileExistsError(path)

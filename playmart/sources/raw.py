"""Read every file under a folder into raw records of ``file_path`` and ``raw_text``.

Folders are read recursively, and ``file_path`` is relative to the source folder. As usual in
Spark, empty files and names starting with ``_`` or ``.`` are skipped, so a producer can upload
under such a name and rename the file once it is complete.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart.storage import files
from playmart.storage.scratch import create_temporary_folder

FILES_PER_TASK = 2000
# Limit the files per scan, because Spark holds the whole file listing on the driver.
FILES_PER_SCAN = 1_000_000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one record per line, splitting large files across tasks and decompressing as needed.

    Folders with more than ``FILES_PER_SCAN`` files are compacted into scratch space in batches.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    return _scan_in_batches(
        spark, folder, reader, lambda lines, _: _records(lines, folder)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 file as a single record, regardless of line count.

    Spark plans one task per 32 small files. Coalescing to at most ``FILES_PER_TASK`` files per
    task reduces scheduling overhead and the number of small output files. Folders with more than
    ``FILES_PER_SCAN`` files are compacted into scratch space in batches.
    """

    def to_records(documents: DataFrame, file_count: int) -> DataFrame:
        text = documents.select(
            F.col("content").cast("string").alias("value"), "_metadata"
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(file_count / FILES_PER_TASK),
        )
        return _records(text, folder).coalesce(num_partitions)

    # The binary reader opens a file several times faster than the whole-text reader.
    return _scan_in_batches(spark, folder, spark.read.format("binaryFile"), to_records)


def with_empty_files(records: DataFrame, folder: str) -> DataFrame:
    """Append a blank record for every file in ``folder`` so that empty files are also counted."""
    spark = records.sparkSession

    def to_blank_records(documents: DataFrame, _: int) -> DataFrame:
        uris = spark.createDataFrame(zip(documents.inputFiles()), "uri string")
        return uris.select(
            _relative_file_path(spark, F.col("uri"), folder),
            F.lit("").alias("raw_text"),
        )

    blank_records = _scan_in_batches(
        spark, folder, spark.read.format("binaryFile"), to_blank_records
    )
    return records.unionByName(blank_records)


def get_source_folder(records: DataFrame) -> str:
    """Return the base folder of the records' paths, or an empty string if read from a table."""
    return records.schema["file_path"].metadata.get("folder", "")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one record per line, like ``read_lines``. A file never spans micro-batches."""
    return _records(
        create_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n"),
        folder,
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests every file under a folder once, regardless of age."""
    # By default Spark ignores files that are a week older than the newest it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _scan_in_batches(
    spark: SparkSession,
    folder: str,
    reader: DataFrameReader,
    convert: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Scan all files in bounded batches and combine the results of ``convert(df, file_count)``."""

    def scan(paths: list[str], file_count: int) -> DataFrame:
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return convert(reader.load(escaped_paths, recursiveFileLookup=True), file_count)

    batches = _iter_path_batches(spark, folder)
    first, second = next(batches), next(batches, None)
    if second is None:
        return scan(*first)
    scratch_path = create_temporary_folder(spark)
    for batch in chain([first, second], batches):
        batch_df = scan(*batch)
        batch_df.write.mode("append").parquet(scratch_path)
    return spark.read.schema(batch_df.schema).parquet(scratch_path)


def _iter_path_batches(
    spark: SparkSession, folder: str
) -> Iterator[tuple[list[str], int]]:
    paths, batch_size = [], 0
    for path, file_count in files.iter_subtrees(spark, folder, FILES_PER_SCAN):
        if batch_size + file_count > FILES_PER_SCAN:
            yield paths, batch_size
            paths, batch_size = [], 0
        paths.append(path)
        batch_size += file_count
    yield paths, batch_size


def _records(text: DataFrame, folder: str) -> DataFrame:
    file_path = _relative_file_path(
        text.sparkSession, F.col("_metadata.file_path"), folder
    )
    return text.select(file_path, F.col("value").alias("raw_text"))


def _relative_file_path(spark: SparkSession, uri: Column, folder: str) -> Column:
    prefix_pattern = (
        rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{files.depth(spark, folder)}}}/"
    )
    encoded_path = F.regexp_replace(uri, prefix_pattern, "")
    # Escape "+" first: it is literal in a URI path, but url_decode would turn it into a space.
    file_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return file_path.alias(
        "file_path", metadata={"folder": files.qualify_path(spark, folder)}
    )

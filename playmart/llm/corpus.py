"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path
from urllib.parse import quote

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sizes import input_bytes
from playmart.storage import files

# Regex character classes without the enclosing brackets, valid in both Java and Python.
WHITE_SPACE = r"\x20\x09-\x0D"
ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Python rejects, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def split_normalized_words(text: Column) -> Column:
    """Lowercase A-Z and split into words of ASCII letters, digits and non-ASCII characters."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowercased, f"[{ASCII_SEPARATORS}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it into downstream filters or projections."""
    return F.explode_outer(F.array(value))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small input files across cores. Larger inputs already have enough splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions > 1
        and size_bytes < parallelism * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures the size.

    Several copies of each text batch are held off-heap, and the default size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "7m")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning small inputs for expensive per-row work."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` whose 0/1 labels all agree, ignoring other values."""
    label = F.col(label_col).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def arrow_uri(spark: SparkSession, directory: str) -> str:
    """Convert a Spark directory path to a URI that ``pyarrow.fs`` can resolve within a task."""
    scheme, location = files.qualify_path(spark, directory).split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def vocabulary_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a local tokenizer file so that executors don't need their own copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is over {MAX_VOCABULARY_BYTES} bytes, too large for a tokenizer"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())

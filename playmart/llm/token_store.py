"""Tokenize a corpus into a folder of binary token id files, and read them back.

Each task attempt writes one uniquely named file in the ``plane_files`` format. Spark then commits
``manifest``, a Parquet table listing the valid files. A lost executor or a speculative task leaves
at most an orphaned file, and a store is incomplete until its manifest exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import corpus
from playmart.llm.batches import bounded_ranges, add_special_tokens, text_slices
from playmart.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from playmart.llm.text_encoder import TextEncoder
from playmart.operators.numbering import sort_across_partitions
from playmart.storage import files

_IDS_PER_BATCH = 2_000_000


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    plane_bits: int = 8,
    block_ids: int = 65_536,
) -> None:
    """Write each document's token ids followed by ``eos_id``, ordered by ``doc_id``.

    A null or empty text is stored as the EOS id alone, and a long text can span multiple blocks.
    Duplicate rows are kept. Rows with the same ``doc_id`` are ordered by text hash, and null ids
    sort last. Other columns are ignored, and empty input produces a store with no token files.
    Fails if the store already exists.

    Args:
        folder: Output folder, accessible to both Spark and ``pyarrow.fs`` on every executor.
        tokenizer_path: Local tokenizer file for the tokenizers library. No special tokens are
            added.
        plane_bits: 8 for byte planes or 1 for bit planes.
    """
    spark = docs.sparkSession
    vocabulary = corpus.broadcast_vocabulary(spark, tokenizer_path)
    max_token_id = max(
        eos_id, *Tokenizer.from_buffer(vocabulary.value).get_vocab().values()
    )
    layout = PlaneLayout(max_token_id.bit_length(), plane_bits, block_ids)
    uri = corpus.arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = TextEncoder(vocabulary.value)
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(
            f"{path}/{file_name}", buffer_size=1 << 20
        ) as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                for rows in text_slices(batch["text"]):
                    ids = add_special_tokens(
                        encoder.encode(batch["text"][rows]), [], [eos_id]
                    )
                    writer.append(batch["doc_id"][rows], ids)
            n_docs, n_tokens = writer.finish()
        entry = {
            "number": partition_id,
            "file": file_name,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        F.col("doc_id").cast("long"), corpus.valid_utf8_text().alias("text")
    )
    sorted_texts = sort_across_partitions(
        texts, [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    )
    manifest = sorted_texts.mapInArrow(
        write_partition, "number long, file string, n_docs long, n_tokens long"
    )
    files.make_folder(spark, folder)
    manifest.write.parquet(f"{folder}/manifest")


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file`` with its ``number``, ``n_docs``, ``n_tokens`` and ``start`` offset."""
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("number"))
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "start", cumulative_tokens - F.col("n_tokens")
    )


def read_token_store(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Args:
        packed: Return ``ids`` as one binary value of little-endian unsigned 32-bit integers
            instead of an array.
    """
    uri = corpus.arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _documents(PlaneReader(file), entry["start"], packed)

    manifest = list_token_files(spark, folder).select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _documents(
    reader: PlaneReader, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for first, end in bounded_ranges(reader.starts, _IDS_PER_BATCH):
        starts = reader.starts[first : end + 1]
        values = reader.ids(starts[0], starts[-1])
        offsets = (starts - starts[0]).astype(np.int32)
        if packed:
            buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(values)]
            ids = pa.Array.from_buffers(pa.binary(), end - first, buffers)
        else:
            ids = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        columns = [
            reader.doc_ids[first:end],
            starts[:-1] + base_offset,
            np.diff(starts),
            ids,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

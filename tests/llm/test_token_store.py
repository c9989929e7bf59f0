"""Tests that token files store the reference tokenizer's IDs in order and support random access."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.corpus import vocabulary_path
from playmart.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from playmart.llm.text_encoder import TextEncoder
from playmart.llm.token_store import (
    read_token_store,
    list_token_files,
    write_token_store,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_table_rows

FRAGMENTS = [
    *" \n\t.,'!aZ7é×ß中😀\xa0\x85\u2003\u0301",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
    "the",
]


@cache
def library(name=queries.BYTE_TOKENIZER):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return TextEncoder(Path(vocabulary_path(name)).read_bytes())


def reference_token_ids(text):
    return [*library().encode(text or "", add_special_tokens=False).ids, queries.END_ID]


def serialize_documents(documents, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(documents):
        writer.append(pa.array([doc_id]), pa.array([ids], pa.list_(pa.int32())))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder(name).encode(pa.array(["before", *texts])[1:]).to_pylist() == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**18 - 1), max_size=40)),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
    st.data(),
)
def test_arbitrary_token_range_round_trips(documents, plane_bits, ids_per_block, data):
    file_bytes = serialize_documents(
        documents, PlaneLayout(18, plane_bits, ids_per_block)
    )
    reader = PlaneReader(pa.BufferReader(file_bytes))
    ids = [token for document in documents for token in document]
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.starts.tolist() == [0, *accumulate(map(len, documents))]
    assert reader.ids(start, end).tolist() == ids[start:end]


def test_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(0).zipf(1.1, 200_000) % 50_000
    assert len(serialize_documents([ids], PlaneLayout(16))) < len(
        zstandard.compress(ids.astype("<u4"))
    )


def test_corruption_only_fails_reads_of_affected_chunk():
    file_bytes = bytearray(
        serialize_documents([range(3_000)], PlaneLayout(16, block_ids=1_000))
    )
    # Simulate corruption with a bit flip here and a truncation below.
    file_bytes[40] ^= 1
    reader = PlaneReader(pa.BufferReader(file_bytes))
    assert reader.ids(1_500, 1_502).tolist() == [1_500, 1_501]
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))


def test_rejects_id_exceeding_layout_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        serialize_documents([[256]], PlaneLayout(8))


@pytest.mark.usefixtures("many_tasks")
def test_report_matches_reference_tokenizer(spark, sample_folder):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_folder, "documents", "doc_id", "text")
    ):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.stored_token_ids(spark, sample_folder)) == expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_round_trip_through_bit_planes(spark, odd_docs, tmp_path):
    store_dir = tmp_path / "a store"
    tokenizer_path = vocabulary_path(queries.BYTE_TOKENIZER)
    write_token_store(
        odd_docs, str(store_dir), tokenizer_path, queries.END_ID, 1, block_ids=1_001
    )
    # Simulate a partial file left by a task on a lost executor.
    (store_dir / "tokens-000000-lost.bin").write_bytes(b"cut short")

    actual = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )
    assert list_token_files(spark, str(store_dir)).count() > 1
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    doc_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None]
    assert [row.doc_id for row in actual] == [*sorted(doc_ids), None, None]
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(odd_docs, str(store_dir), tokenizer_path, queries.END_ID)


def test_empty_input_writes_empty_store(spark, no_docs, tmp_path):
    write_token_store(
        no_docs, str(tmp_path), vocabulary_path(queries.BYTE_TOKENIZER), 2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []

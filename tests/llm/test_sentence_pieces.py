"""Tests that the prefix table matches BPE merging and yields the same token IDs as SentencePiece."""

import hashlib
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm import batches, prefix_table, queries
from playmart.llm.corpus import vocabulary_path
from playmart.llm.prefix_table import PrefixTable
from playmart.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_table_rows

FRAGMENTS = [
    *" ▁\n\r\t\x00.=a7é中😀\ufffd",
    "   ",
    "</s>",
    "<s>",
    "<unk>",
    "<0x41>",
    "the",
    "ing",
]


@cache
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_MODEL))


@cache
def encoder():
    return PieceEncoder(Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes())


def reference_bpe_merge(word, scores):
    symbols = list(word)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.lists(st.text("ab", max_size=30) | st.text("abc", max_size=10)),
)
def test_prefix_table_matches_bpe_with_tied_scores_and_vocabulary_gaps(scores, words):
    table = PrefixTable(scores)
    assert [table.split(word) for word in words] == [
        reference_bpe_merge(word, scores) for word in words
    ]


def test_pair_cache_eviction_does_not_change_splits(monkeypatch):
    monkeypatch.setattr(prefix_table, "_MAX_KNOWN_PAIRS", 2)
    scores = {"ab": 3, "ba": 2, "aba": 1, "bb": 3}
    assert PrefixTable(scores).split("abababbbaab") == reference_bpe_merge(
        "abababbbaab", scores
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_sentencepiece_on_arbitrary_text(texts):
    assert encoder().encode(pa.array(texts)).to_pylist() == library().encode(
        texts, add_eos=True
    )


def test_encoder_matches_sentencepiece_on_all_pieces_and_repeated_characters():
    pieces = [library().id_to_piece(n) for n in range(library().vocab_size())]
    texts = [*pieces, "".join(pieces).replace("▁", "")]
    texts += [
        f"{char * n}{suffix}"
        for char in " =a"
        for n in range(70)
        for suffix in ("", "the", "7")
    ]
    assert encoder().encode(pa.array(texts)).to_pylist() == library().encode(
        texts, add_eos=True
    )


def test_small_slices_and_cache_eviction_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(batches, "WORD_CACHE_BYTES", 10_000)
    texts = pa.array(generate_text(seed, 10 * seed) for seed in range(40))
    chunks = [
        encoder().encode(texts[row_slice]) for row_slice in batches.text_slices(texts)
    ]
    assert pa.concat_arrays(chunks).to_pylist() == library().encode(
        texts.to_pylist(), add_eos=True
    )


def test_rejects_non_bpe_model(monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "encode", lambda self, text: [5, 6, 7])
    with pytest.raises(ValueError, match="not a merge-type model"):
        encoder().check_model()


def test_round_trip_report_matches_sentencepiece(spark, sample_folder):
    expected = []
    for doc_id, text in read_table_rows(sample_folder, "documents", "doc_id", "text"):
        ids = library().encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library().decode(ids))
        expected.append((doc_id, len(ids), *digests, True))
    result_df = queries.piece_round_trip(spark, sample_folder)
    assert physical_plan(result_df).count("encode(") == 1
    assert_same_rows(result_df.collect(), expected)


def test_edge_case_rows_round_trip(odd_docs):
    model_path = vocabulary_path(queries.PIECE_MODEL)
    result_df = decode_pieces(
        encode_pieces(odd_docs, model_path, add_begin=True, add_end=False), model_path
    )
    assert result_df.columns == [*odd_docs.columns, "decoded"]
    expected = [
        (n, library().encode(text or "", add_bos=True), text or "")
        for n, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded").collect(), expected)


def test_handles_null_ids_invalid_utf8_and_empty_input(spark, no_docs):
    model_path = vocabulary_path(queries.PIECE_MODEL)
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array()), (array(264, NULL)) AS lists(ids)"
    )
    assert collect_sorted_rows(decode_pieces(ids_df, model_path), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]
    # Inject a synthetic invalid UTF-8 byte.
    malformed_df = encode_pieces(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), model_path
    )
    assert collect_sorted_rows(decode_pieces(malformed_df, model_path), "decoded") == [
        ("a\ufffd",)
    ]
    assert queries.encoded_and_decoded(no_docs).collect() == []

"""Encode and decode a corpus with a SentencePiece BPE model.

The sentencepiece library handles model loading, normalization and decoding. Token ids come from
``prefix_table`` and match the library's. Encoding and decoding are row-wise and need no shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm import corpus
from playmart.llm.batches import WordCache, add_special_tokens, text_slices
from playmart.llm.prefix_table import PrefixTable
from playmart.operators.sets import unique_column_name

SPACE_MARK = "▁"

_PROBED_PIECES = 2_000


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = False,
    add_end: bool = True,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, replacing any existing column of that name.

    Null or empty text yields only the requested BOS and EOS ids. Control strings are encoded as
    ordinary text. Out-of-vocabulary characters use byte fallback if available, or the unknown id.
    Merges with equal scores are applied leftmost first. All rows are preserved, including
    duplicates, and empty input yields empty output. Models that the prefix table does not support,
    such as unigram models, are rejected.

    Args:
        and_decode: Also add the ``decode_pieces`` output, avoiding a second Python worker per task.
    """
    model = corpus.broadcast_vocabulary(docs.sparkSession, model_path)
    PieceEncoder(model.value, add_begin, add_end).check_model()
    output_columns = ["ids", "decoded"] if and_decode else ["ids"]

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or PieceEncoder(model.value, add_begin, add_end)
            for row_slice in text_slices(texts):
                ids = encoder.encode(texts[row_slice])
                decoded = (
                    _decode_batch(encoder.processor, ids)
                    if and_decode
                    else pa.nulls(len(ids), "str")
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    corpus.limit_arrow_batch_size(docs.sparkSession)
    temp_column = unique_column_name(docs, "encoded")
    # Marked nondeterministic only to stop the optimizer re-running the UDF for each use of the ids.
    encoded = corpus.repartition_small_input(docs).withColumn(
        temp_column, encode.asNondeterministic()(corpus.valid_utf8_text())
    )
    return encoded.withColumns(
        {column: F.col(temp_column)[column] for column in output_columns}
    ).drop(temp_column)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null ids decode to empty text."""
    model = corpus.broadcast_vocabulary(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield _decode_batch(processor, batch.fill_null([]))

    return encoded.withColumn("decoded", decode.asNondeterministic()("ids"))


def _decode_batch(processor: SentencePieceProcessor, batch: pa.ListArray) -> pa.Array:
    texts = (
        processor.decode(row.values.drop_null().to_numpy().tolist()) for row in batch
    )
    return pa.array((text.encode() for text in texts), pa.string())


class PieceEncoder:
    """Encodes batches of texts as token ids within a single task."""

    def __init__(self, model: bytes, add_begin: bool = False, add_end: bool = True):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self._begin = [processor.bos_id()] * add_begin
        self._end = [processor.eos_id()] * add_end
        self._ids = {
            processor.id_to_piece(i): i
            for i in range(processor.vocab_size())
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._has_bytes = processor.is_byte(self._byte_ids[0])
        self._words = WordCache(_word_starts)
        self._table = PrefixTable(
            {piece: processor.get_score(i) for piece, i in self._ids.items()}
        )

    def check_model(self) -> None:
        """Validate that the model is supported.

        Raises:
            ValueError: If a requested BOS or EOS id is missing, a piece crosses a word boundary,
                or the ids for a sample text differ from the library's.
        """
        if min([0, *self._begin, *self._end]) < 0:
            raise ValueError("the model lacks the begin or end id that was asked for")
        pieces = list(self._ids)[:_PROBED_PIECES]
        sample_text = " ".join([*pieces, "".join(pieces).replace(SPACE_MARK, "")])
        expected = self._begin + self.processor.encode(sample_text) + self._end
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids)
        if spans_words or self.encode(pa.array([sample_text])).to_pylist() != [
            expected
        ]:
            raise ValueError("not a merge-type model whose pieces stay within words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = (
            self.processor.normalize(text.as_py())
            for text in texts.cast(pa.large_binary())
        )
        token_ids = self._words.encode(
            pa.array(normalized, pa.string()), self._encode_words
        )
        return add_special_tokens(token_ids, self._begin, self._end)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        vocab, unk_id = self._ids, self.processor.unk_id()
        for word in words.to_numpy(zero_copy_only=False):
            for piece in self._table.split(word):
                if piece in vocab:
                    ids.append(vocab[piece])
                elif self._has_bytes:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                elif len(ids) == offsets[-1] or ids[-1] != unk_id:
                    ids.append(unk_id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first byte of each run of ``SPACE_MARK`` characters."""
    first, second, third = SPACE_MARK.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask

"""Term extraction for the toxicity model: words and their prefix stems.

A stem is the first few characters of a longer word, followed by ``*``. Stems let the model
generalise to unseen inflections of a known word, in any language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.batches import texts_to_bytes, bytes_to_texts
from playmart.llm.corpus import ASCII_SEPARATORS

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_NORMALIZATION_TABLE = re.sub(
    f"[{ASCII_SEPARATORS}]".encode(), b" ", bytes(range(256))
).lower()
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚…–—¡¿"


def count_terms(texts: pa.Array, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per ``term``: overall (``texts``) and toxic (``flagged``)."""
    rows, word_indices, term_arrays = _extract_terms(texts)
    for terms in term_arrays:
        encoded = terms.dictionary_encode()
        n_terms = len(encoded.dictionary)
        text_indices, term_indices, _ = _count_occurrences(
            rows, encoded.indices.fill_null(-1).to_numpy()[word_indices], n_terms
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary.cast(pa.string()),
                "texts": np.bincount(term_indices, minlength=n_terms),
                "flagged": np.bincount(
                    term_indices[labels[text_indices] == 1], minlength=n_terms
                ),
            }
        )


def build_term_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log(1 + count) of each vocabulary term as a COO matrix (rows, columns, values)."""
    rows, word_indices, term_arrays = _extract_terms(texts)
    occurrences = []
    for terms in term_arrays:
        columns = (
            pc.index_in(terms, vocabulary.cast(terms.type)).fill_null(-1).to_numpy()
        )
        occurrences.append(
            _count_occurrences(rows, columns[word_indices], len(vocabulary))
        )
    rows, columns, counts = map(np.concatenate, zip(*occurrences))
    return rows, columns, np.log1p(counts)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the text index and dictionary index of each word occurrence, and the term arrays.

    The term arrays are aligned with the dictionary: one of whole words, then one per stem length.
    """
    data, offsets = texts_to_bytes(texts)
    tokenized = pc.ascii_split_whitespace(
        bytes_to_texts(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
    encoded = tokenized.flatten().dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _TYPOGRAPHIC_MARKS)
    lengths = pc.utf8_length(words)
    term_arrays = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "*")
        term_arrays.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return (
        tokenized.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
        term_arrays,
    )


def _count_occurrences(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs and their counts, ignoring column -1."""
    is_known = columns >= 0
    flat_indices, counts = np.unique(
        rows[is_known] * n_columns + columns[is_known], return_counts=True
    )
    return *np.divmod(flat_indices, max(n_columns, 1)), counts

"""Helpers for processing Arrow text batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. Its working arrays are about ten times as large.
SLICE_BYTES = 4 * 1024 * 1024
# Size limit for a task's cache of words and token ids; the cache is cleared when it is exceeded.
WORD_CACHE_BYTES = 32 * 1024 * 1024

_WORDS_PER_CALL = 1_000


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield item ranges spanning at most ``max_size`` in ``offsets``, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of texts totaling at most ``SLICE_BYTES``; a longer text gets its own slice."""
    for start, end in bounded_ranges(texts_to_bytes(texts)[1], SLICE_BYTES):
        yield slice(start, end)
        # Spark keeps idle workers alive, and each would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


class WordCache:
    """Tokenizes batches of texts word by word, caching the token ids of each distinct word.

    Args:
        word_starts: Returns a mask of the bytes before which a text can be split without changing
            its token ids.
    """

    def __init__(self, word_starts: Callable[[np.ndarray], np.ndarray]):
        self._word_starts = word_starts
        self._forget()

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_words`` for uncached words."""
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_texts(data, word_offsets).dictionary_encode()
        cache_indices = self._numbers(words.dictionary)
        batch_starts = range(len(self._ids), len(self._words), _WORDS_PER_CALL)
        new_ids = (
            encode_words(self._words.slice(start, batch_starts.step))
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        token_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        text_offsets = token_ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, token_ids.values)

    def _numbers(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, appending words that are not yet cached."""
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


def add_special_tokens(
    rows: pa.ListArray, before: Sequence[int], after: Sequence[int]
) -> pa.ListArray:
    """Prepend ``before`` and append ``after`` to each list of token ids."""
    offsets = rows.offsets.to_numpy()
    positions = np.repeat(
        np.column_stack([offsets[:-1], offsets[1:]]), [len(before), len(after)], 1
    )
    values = np.insert(
        rows.values.to_numpy(), positions.ravel(), [*before, *after] * len(rows)
    )
    shift = np.arange(len(offsets), dtype=np.int32) * (len(before) + len(after))
    return pa.ListArray.from_arrays(offsets + shift, values)

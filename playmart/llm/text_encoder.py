"""Encoding batches of texts with the tokenizers library inside one task."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from playmart.llm.batches import WordCache, texts_to_bytes, bytes_to_texts

_WORDS_PER_RUN = 64


class TextEncoder:
    """Gives the library's ids, while the library sees each distinct word only once.

    A byte-level tokenizer that splits by its usual pattern never merges across the cuts made
    here, so the ids are those of the whole text. Any other tokenizer is given whole texts.
    """

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = self._tokenizer.get_vocab()
        self._words = WordCache(_word_starts) if self._splits_words(tokens) else None
        # A byte-level token is spelt with one character for each of its bytes.
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int32)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words is not None:
            return self._words.encode(texts, self._encode_words)
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _splits_words(self, tokens: dict[str, int]) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(byte in tokens for byte in splitter.alphabet())
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                added.content.isascii()
                and not set(added.content) & set(" \n.,")
                and not (added.lstrip or added.rstrip or added.single_word)
                for added in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Words go to the library joined in short runs, wherever they could be cut apart again."""
        data, ends = texts_to_bytes(words)
        joined = np.append(_word_starts(data), False)[ends]
        joined[::_WORDS_PER_RUN] = False
        (encoded,) = self._tokenizer.encode_batch_fast(
            [bytes_to_texts(data, ends[~joined]).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoded.ids, np.int32)
        offsets = np.searchsorted(self._token_bytes[ids].cumsum(), ends, "right")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """A space or line break after a visible character, and a comma or period after a-z."""
    before, here = data[:-1], data[1:]
    visible = (before > 0x20) & (before < 0x7F)
    # No character from U+00C0 to U+07FF, whose first of two bytes is C3 to DF, is white space.
    visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    starts = np.zeros(len(data), bool)
    starts[1:] = visible & ((here == ord(" ")) | (here == ord("\n")))
    after_letter = (before >= ord("a")) & (before <= ord("z"))
    starts[1:] |= after_letter & ((here == ord(",")) | (here == ord(".")))
    return starts

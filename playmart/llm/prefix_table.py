"""Byte-pair encoding (BPE) using a table of the last piece of each prefix of a word.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first. A
sequence of pieces is the BPE output if and only if every adjacent pair is compatible, meaning that
encoding their concatenation yields the same two pieces. Of all pieces that end a prefix, exactly
one is therefore compatible with the last piece of the preceding text, and it becomes that prefix's
table entry. An Aho-Corasick automaton enumerates the candidates, and the word's pieces are
recovered by backtracking through the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

# Bounds the memory of the pair compatibility cache, which is cleared when it exceeds this size.
_MAX_KNOWN_PAIRS = 2_000_000


class PrefixTable:
    """Splits words into vocabulary pieces, given a mapping from piece to merge score."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._known_pairs = 0
        self._automaton = ahocorasick.Automaton()
        # A character takes part in merges even if it is not a piece by itself.
        self._alphabet = set().union(*scores)
        # Insert the most frequent pieces first so that they come first among each node's children.
        for piece in [*sorted(scores, key=scores.get, reverse=True), *self._alphabet]:
            self._automaton.add_word(piece, (piece, len(piece) - 1, {}))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        """Split ``word`` into pieces, emitting each out-of-vocabulary character separately."""
        if self._alphabet.issuperset(word):
            return self._split_known(word)
        pieces, start = [], 0
        for i, character in enumerate(word):
            if character not in self._alphabet:
                pieces += [*self._split_known(word[start:i]), character]
                start = i + 1
        return pieces + self._split_known(word[start:])

    def _split_known(self, word: str) -> list[str]:
        last_pieces = [""]
        prefix_length = 0
        for end, (piece, lookback, pair_cache) in self._automaton.iter(word):
            if end == prefix_length:
                prev_piece = last_pieces[end - lookback]
                is_compatible = pair_cache.get(prev_piece)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_piece] = self._test_pair(
                        prev_piece, piece
                    )
                if is_compatible:
                    last_pieces.append(piece)
                    prefix_length += 1
        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _test_pair(self, left: str, right: str) -> bool:
        self._known_pairs += 1
        if self._known_pairs > _MAX_KNOWN_PAIRS:
            for _, _, pair_cache in self._automaton.values():
                pair_cache.clear()
            self._known_pairs = 0
        is_reachable = self._history(right)[-1][0] == right
        return is_reachable and (not left or self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges by score and check that no cross-boundary merge comes first."""
        left_history = self._history(left)
        right_history = self._history(right)
        i = j = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per step of encoding ``piece`` alone."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                i = scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = steps
        return self._histories[piece]

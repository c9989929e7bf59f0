"""A hierarchical index over Gray-ordered 64-bit patterns for Hamming distance joins.

Adjacent patterns in Gray order share many bits. Each node stores the bits common to all of its
children as a mask and a pattern. Masks only grow toward the leaves, so the distance between two
nodes is a lower bound for their descendants, and node pairs above the threshold can be pruned.
See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)

_FAN_OUT = 4
# Maximum node pairs expanded per batch. Bounds memory use regardless of pattern density.
_PAIRS_PER_STEP = 2_048

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Level:
    """One level of the index.

    Node n has common bits ``patterns[n]`` under ``masks[n]``; its children start at ``children[n]``.
    """

    masks: np.ndarray
    patterns: np.ndarray
    children: np.ndarray | None = None

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between leaves under ``a`` and ``b``."""
        common_mask = self.masks[a] & self.masks[b]
        return np.bitwise_count((self.patterns[a] ^ self.patterns[b]) & common_mask)


class UnionFind:
    """A disjoint-set forest over nodes 0, 1, ..., with each set rooted at its smallest node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    @classmethod
    def of(cls, labels: np.ndarray) -> UnionFind:
        """Build a forest in which nodes with equal ``labels`` are connected."""
        forest = cls(len(labels))
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        forest.roots = first_indices[inverse]
        return forest

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unconnected := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[unconnected]]
            b = self.roots[b[unconnected]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> Pairs:
        """Return the non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]


def shared_bits(masks: np.ndarray, patterns: np.ndarray, starts: np.ndarray) -> Pairs:
    """Return the mask and pattern of the common bits in each group delimited by ``starts``."""
    ones = np.bitwise_and.reduceat(masks & patterns, starts)
    zeros = np.bitwise_and.reduceat(masks & ~patterns, starts)
    return ones | zeros, ones


class GrayIndex:
    """An index of unsigned, Gray-ordered ``patterns`` with one tree per run of equal ``buckets``.

    A leaf is a full fingerprint or, if ``masks`` is given, the common bits of a group of them.
    ``comparisons`` counts the node pairs compared across all searches.
    """

    def __init__(
        self,
        patterns: np.ndarray,
        buckets: np.ndarray | None = None,
        masks: np.ndarray | None = None,
    ):
        buckets = np.zeros(len(patterns), np.int64) if buckets is None else buckets
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self._levels = [_Level(masks, patterns)]
        self.comparisons = 0
        while (same_bucket := buckets[1:] == buckets[:-1]).any():
            nodes = np.arange(len(buckets))
            bucket_start = np.maximum.accumulate(
                np.where(np.append(False, same_bucket), 0, nodes)
            )
            starts = np.flatnonzero((nodes - bucket_start) % _FAN_OUT == 0)
            masks, patterns = shared_bits(masks, patterns, starts)
            self._levels.append(
                _Level(masks, patterns, np.append(starts, len(buckets)))
            )
            buckets = buckets[starts]

    def groups(
        self,
        max_distance: int,
        components: UnionFind | None = None,
        across: bool = False,
    ) -> UnionFind:
        """Return the connected components of ``close_pairs``, updating ``components`` if given.

        Node pairs whose leaves are all already connected are also pruned. This avoids pairwise
        comparison within dense clusters of near-duplicates, where distance prunes little.
        """
        forest = components or UnionFind(len(self._levels[0].masks))
        for a, b in self.close_pairs(max_distance, forest, across):
            forest.connect(a, b)
        return forest

    def close_pairs(
        self,
        max_distance: int,
        components: UnionFind | None = None,
        across: bool = False,
    ) -> Iterator[Pairs]:
        """Yield batches of leaf pairs ``a < b`` from the same tree within ``max_distance`` bits.

        Args:
            components: Skip pairs that are already connected in this forest.
            across: Compare each tree with the next one instead of with itself.
        """
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)

        def descend(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[Pairs]:
            if depth == 0:
                yield self._unconnected(depth, a[a < b], b[a < b], components)
                return
            children = self._levels[depth].children
            child_level = self._levels[depth - 1]
            # Stride across all pairs so that early batches merge as many components as possible.
            num_batches = -(-len(a) // _PAIRS_PER_STEP)
            for i in range(num_batches):
                batch_a, batch_b = self._unconnected(
                    depth, a[i::num_batches], b[i::num_batches], components
                )
                batch_a = batch_a[:, None]
                batch_b = batch_b[:, None]
                left = children[batch_a] + left_offsets
                right = children[batch_b] + right_offsets
                is_valid = (
                    (left < children[batch_a + 1])
                    & (right < children[batch_b + 1])
                    & (left <= right)
                )
                left, right = left[is_valid], right[is_valid]
                self.comparisons += len(left)
                is_close = child_level.differences(left, right) <= max_distance
                yield from descend(depth - 1, left[is_close], right[is_close])

        roots = np.arange(len(self._levels[-1].masks))
        a, b = (roots[:-1], roots[1:]) if across else (roots, roots)
        is_close = self._levels[-1].differences(a, b) <= max_distance
        return descend(len(self._levels) - 1, a[is_close], b[is_close])

    def _unconnected(
        self, depth: int, a: np.ndarray, b: np.ndarray, components: UnionFind | None
    ) -> Pairs:
        if components is None:
            return a, b
        min_root = max_root = components.roots
        for level in self._levels[1 : depth + 1]:
            min_root = np.minimum.reduceat(min_root, level.children[:-1])
            max_root = np.maximum.reduceat(max_root, level.children[:-1])
        unconnected = np.minimum(min_root[a], min_root[b]) < np.maximum(
            max_root[a], max_root[b]
        )
        return a[unconnected], b[unconnected]

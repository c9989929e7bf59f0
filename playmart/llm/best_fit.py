"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class _Node(NamedTuple):
    """A node in an AVL tree of bins, keyed by (remaining capacity, bin id)."""

    key: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


def best_fit_decreasing(
    size_counts: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int]]:
    """Assign each item to the fullest bin it fits in, yielding (bin id, item count) in order.

    An item that fits no bin opens a new one, even if it exceeds the capacity. Once ``max_bins``
    are open it overfills the emptiest instead. The selected bin remains the best fit for the next
    item of the same size, so as many items as fit are assigned in one step.

    Args:
        size_counts: (size, item count) pairs with positive sizes, in descending order of size.
    """
    tree, num_bins = None, 0
    for size, count in size_counts:
        while count:
            best_bin = _ceiling(tree, (size, 0))
            if best_bin is None and num_bins == max_bins:
                best_bin = _max_key(tree)
            if best_bin is None:
                best_bin = (capacity, num_bins)
                num_bins = num_bins + 1
            else:
                tree = _delete(tree, best_bin)
            remaining_capacity, bin_id = best_bin
            num_assigned = min(count, max(remaining_capacity // size, 1))
            tree = _insert(tree, (remaining_capacity - num_assigned * size, bin_id))
            count -= num_assigned
            yield bin_id, num_assigned


def compute_balanced_capacity(
    size_counts: Iterable[tuple[int, int]], total_size: int, num_bins: int
) -> int:
    """Divide ``total_size`` evenly across bins, after giving each oversized item its own bin."""
    for size, count in size_counts:
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return total_size // num_bins


def _ceiling(node: _Node | None, key: tuple[int, int]) -> tuple[int, int] | None:
    candidate = None
    while node:
        candidate, node = (
            (node.key, node.left) if node.key >= key else (candidate, node.right)
        )
    return candidate


def _max_key(node: _Node) -> tuple[int, int]:
    return _max_key(node.right) if node.right else node.key


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _delete(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(node.key, _delete(node.left, key), node.right)
    if key > node.key:
        return _rebalance(node.key, node.left, _delete(node.right, key))
    if node.left is None:
        return node.right
    predecessor = _max_key(node.left)
    return _rebalance(predecessor, _delete(node.left, predecessor), node.right)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left)
        return _rotate_right(_make_node(key, left, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right)
        return _rotate_left(_make_node(key, left, right))
    return _make_node(key, left, right)


def _rotate_left(node: _Node) -> _Node:
    return _make_node(
        node.right.key,
        _make_node(node.key, node.left, node.right.left),
        node.right.right,
    )


def _rotate_right(node: _Node) -> _Node:
    return _make_node(
        node.left.key, node.left.left, _make_node(node.key, node.left.right, node.right)
    )

"""Simple tree matching (Yang, 1991): a maximum matching by label, preserving parents and order."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, chain, pairwise, product
from typing import Protocol

import numpy as np

# Larger alignment tables are not kept in memory in full. Their rows are recomputed on demand.
_TABLE_CELLS = 2**22


class Tree(Protocol):
    """A labelled tree. Trees with identical structure and labels have the same `shape`."""

    label: tuple
    shape: int
    children: Sequence["Tree"]


class TreeMatcher:
    """Matches trees, memoising the matching size for each pair of shapes."""

    def __init__(self):
        self._known: dict[tuple[int, int], int] = {}

    def match(self, node: Tree, slot: Tree) -> dict[Tree, int]:
        """Map each matched descendant of `node` to the sibling index of its slot."""
        slot_indices, stack = {}, [(node, slot)]
        while stack:
            node, slot = stack.pop()
            prefix, nodes, slots = _split_children(node, slot)
            pairs = list(zip(node.children, range(len(prefix))))
            if nodes and slots:
                suffix_pairs = _AlignmentTable(slots, self).pairs(nodes)
                pairs += [(child, len(prefix) + index) for child, index in suffix_pairs]
            slot_indices.update(pairs)
            stack += [(child, slot.children[index]) for child, index in pairs]
        return slot_indices

    def size(self, node: Tree, slot: Tree) -> int:
        """Return the number of pairs in a maximum matching of two trees."""
        if node.label != slot.label:
            return 0
        stack = [(node, slot)]
        while (node.shape, slot.shape) not in self._known:
            prefix, nodes, slots = _split_children(*stack[-1])
            child_pairs = chain(prefix, product(_distinct(nodes), _distinct(slots)))
            if uncached := list(filter(self._is_unknown, child_pairs)):
                stack += uncached
                continue
            suffix_size = (
                _AlignmentTable(slots, self).size(nodes) if nodes and slots else 0
            )
            shapes = tuple(tree.shape for tree in stack.pop())
            self._known[shapes] = (
                1 + sum(self.size(*pair) for pair in prefix) + suffix_size
            )
        return self._known[node.shape, slot.shape]

    def _is_unknown(self, pair: tuple[Tree, Tree]) -> bool:
        node, slot = pair
        return node.label == slot.label and (node.shape, slot.shape) not in self._known


def _split_children(
    node: Tree, slot: Tree
) -> tuple[list[tuple], Sequence[Tree], Sequence[Tree]]:
    """Return the equal-shape prefix pairs, which are always optimal to match, and both suffixes."""
    prefix = []
    for child, child_slot in zip(node.children, slot.children):
        if child.shape != child_slot.shape:
            break
        prefix.append((child, child_slot))
    return prefix, node.children[len(prefix) :], slot.children[len(prefix) :]


def _distinct(trees: Sequence[Tree]) -> list[Tree]:
    return list({tree.shape: tree for tree in trees}.values())


class _AlignmentTable:
    """DP table where cell (i, k) is the maximum matching size of nodes[i:] and the last k slots."""

    def __init__(self, slots: Sequence[Tree], matcher: TreeMatcher):
        self._slots = slots
        self._matcher = matcher
        self._distinct = _distinct(slots)
        index_by_shape = {
            slot.shape: index for index, slot in enumerate(self._distinct)
        }
        self._kinds = np.array([index_by_shape[slot.shape] for slot in reversed(slots)])
        self._empty = np.zeros(len(slots) + 1, np.int32)

    def size(self, nodes: Sequence[Tree]) -> int:
        return int(reduce(self._row_above, reversed(nodes), self._empty)[-1])

    def pairs(self, nodes: Sequence[Tree]) -> Iterator[tuple[Tree, int]]:
        """Yield the (node, slot index) pairs of a maximum matching."""
        remaining = len(self._slots)
        rows = chain(self._rows(nodes, self._empty), [self._empty])
        for node, (row, next_row) in zip(nodes, pairwise(rows), strict=True):
            while row[remaining]:
                gain = self._matcher.size(node, self._slots[-remaining])
                if gain and row[remaining] == gain + next_row[remaining - 1]:
                    yield node, len(self._slots) - remaining
                    remaining -= 1
                    break
                if row[remaining] > row[remaining - 1]:
                    break
                remaining -= 1

    def _rows(
        self, nodes: Sequence[Tree], next_row: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield rows top-down. Large tables are halved recursively, at one extra row per split."""
        if len(nodes) == 1 or len(nodes) * len(next_row) <= _TABLE_CELLS:
            yield from list(
                accumulate(reversed(nodes), self._row_above, initial=next_row)
            )[:0:-1]
        else:
            upper = nodes[: len(nodes) // 2]
            lower = nodes[len(nodes) // 2 :]
            yield from self._rows(
                upper, reduce(self._row_above, reversed(lower), next_row)
            )
            yield from self._rows(lower, next_row)

    def _row_above(self, next_row: np.ndarray, node: Tree) -> np.ndarray:
        gains = [self._matcher.size(node, slot) for slot in self._distinct]
        row = next_row.copy()
        np.maximum(
            next_row[1:],
            next_row[:-1] + np.array(gains, np.int32)[self._kinds],
            out=row[1:],
        )
        return np.maximum.accumulate(row)

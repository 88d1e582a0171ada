"""A kd-tree that runs a batch of range queries in a single traversal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class KdNode:
    """A bounding box around ``members``. Children are numbered 2n and 2n + 1; points below ``cut`` go to the first."""

    number: int
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = 0.0
    children: tuple[KdNode, ...] = ()

    def leaves_within(
        self, centres: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[KdNode, np.ndarray]]:
        """Yield each leaf whose bounding box is within range of any query, with the indices of those queries."""
        stack = [(self, np.arange(len(centres)))]
        while stack:
            node, query_idx = stack.pop()
            deltas = centres[query_idx] - centres[query_idx].clip(node.low, node.high)
            query_idx = query_idx[
                np.einsum("ij,ij->i", deltas, deltas) <= squared_radii[query_idx]
            ]
            if len(query_idx) and node.children:
                stack += [(child, query_idx) for child in node.children]
            elif len(query_idx):
                yield node, query_idx

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf number for each point."""
        leaf_numbers = np.full(len(points), self.number)
        if self.children and len(points):
            is_below = points[:, self.axis] < self.cut
            for child, mask in zip(self.children, (is_below, ~is_below)):
                leaf_numbers[mask] = child.locate(points[mask])
        return leaf_numbers

    def covering(self, low: np.ndarray, high: np.ndarray) -> KdNode:
        """Return a tree with the same splits whose boxes cover all of low..high, for use with unseen points."""
        on_axis = np.arange(len(low)) == self.axis
        boxes = (low, np.where(on_axis, self.cut, high)), (
            np.where(on_axis, self.cut, low),
            high,
        )
        children = tuple(
            child.covering(*box) for child, box in zip(self.children, boxes)
        )
        return KdNode(
            self.number, self.members[:0], low, high, self.axis, self.cut, children
        )


def build_tree(points: np.ndarray, leaf_size: int) -> KdNode:
    """Split at the median of the widest axis until leaves have at most ``leaf_size`` points, even identical ones."""

    def build_node(number: int, members: np.ndarray) -> KdNode:
        low = points[members].min(axis=0)
        high = points[members].max(axis=0)
        if len(members) <= leaf_size:
            return KdNode(number, members, low, high)
        axis = int((high - low).argmax())
        mid = len(members) // 2
        members = members[points[members, axis].argpartition(mid)]
        children = build_node(2 * number, members[:mid]), build_node(
            2 * number + 1, members[mid:]
        )
        return KdNode(
            number, members, low, high, axis, points[members[mid], axis], children
        )

    return build_node(1, np.arange(len(points)))

"""Decision trees as arrays of nodes, in the form that tasks use to score batches of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from modelyard.errors import MalformedModelError, check_model
from modelyard.operators.matrices import to_lists, to_matrix

LEAF = -1
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "pixel",
    "threshold",
    "left_no",
    "right_no",
    "class_counts",
)

# Bounds what is sent to every executor: 8 bytes a count, so about 600 MB with ten classes.
MAX_CLASS_COUNTS = 50_000_000


@dataclass(frozen=True, eq=False)
class Forest:
    """One or more trees. A row goes left where its value at ``pixel`` is at most ``threshold``.

    The arrays have an entry per node. ``left`` and ``right`` hold positions in those arrays.
    """

    inputs: int
    tree_no: np.ndarray
    node_no: np.ndarray
    pixel: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    class_counts: np.ndarray
    max_depth: int | None = None

    @classmethod
    def from_nodes(cls, nodes: pa.Table, inputs: int, classes: int) -> Forest:
        """Build a forest from a table of ``NODE_COLUMNS``, checking that it describes trees."""
        check_model(nodes.num_rows > 0, "the forest has no nodes")
        check_model(
            not any(nodes[name].null_count for name in NODE_COLUMNS),
            "a node holds a null",
        )
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no, node_no, pixel, threshold, left_no, right_no = (
            nodes[name].to_numpy() for name in NODE_COLUMNS[:-1]
        )
        try:
            counts = to_matrix(nodes["class_counts"], classes)
        except ValueError as error:
            raise MalformedModelError(
                f"class counts do not fit the labels: {error}"
            ) from error

        inner = left_no != LEAF
        keys = _node_keys(tree_no, node_no)
        check_model(
            np.all(node_no >= 0) and np.all(np.diff(keys) > 0), "node numbers clash"
        )
        check_model(np.all(inner == (right_no != LEAF)), "a node has only one child")
        check_model(
            np.all((0 <= pixel[inner]) & (pixel[inner] < inputs)), "a pixel is unknown"
        )
        check_model(not np.isnan(threshold[inner]).any(), "a threshold is not a number")
        check_model(np.all(counts >= 0), "a class count is negative")
        check_model(
            np.all(counts[~inner].sum(axis=1) > 0), "a leaf has no class counts"
        )

        def positions(child_no: np.ndarray) -> np.ndarray:
            wanted = _node_keys(tree_no, child_no)
            found = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            check_model(
                np.all((keys[found] == wanted)[inner]), "a child node is missing"
            )
            return np.where(inner, found, LEAF).astype(np.int32)

        left = positions(left_no)
        right = positions(right_no)
        parents = np.bincount(
            np.concatenate([left[inner], right[inner]]), minlength=len(keys)
        )
        check_model(
            np.all(parents == (node_no != 0)), "a node has no parent, or one too many"
        )
        forest = cls(inputs, tree_no, node_no, pixel, threshold, left, right, counts)
        check_model(sum(map(len, forest.levels())) == len(keys), "nodes form a cycle")
        return forest

    def to_nodes(self) -> pa.Table:
        """The table of ``NODE_COLUMNS``, in the order of the arrays."""
        left_no, right_no = (
            np.where(child == LEAF, LEAF, self.node_no[child])
            for child in (self.left, self.right)
        )
        splits = [
            self.tree_no,
            self.node_no,
            self.pixel,
            self.threshold,
            left_no,
            right_no,
        ]
        return pa.table(
            [*splits, to_lists(self.class_counts)], names=list(NODE_COLUMNS)
        )

    @property
    def node_keys(self) -> np.ndarray:
        """A number per node that no other node of the forest has."""
        return _node_keys(self.tree_no, self.node_no)

    @property
    def roots(self) -> np.ndarray:
        """The position of each tree's root, by ascending ``tree_no``."""
        return np.flatnonzero(self.node_no == 0).astype(np.int32)

    def levels(self) -> Iterator[np.ndarray]:
        """The positions of the nodes at depth 0, 1 and so on."""
        level = self.roots
        while len(level):
            yield level
            inner = level[self.left[level] != LEAF]
            level = np.concatenate([self.left[inner], self.right[inner]])

    def cut_at(self, depth: int) -> Forest:
        """The same trees, with rows stopping at the given depth."""
        return replace(self, max_depth=depth)

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """The position of the node at which each row ends, with a column per tree."""
        roots = self.roots
        at = np.tile(roots, len(features))
        moving = np.flatnonzero(self.left[at] != LEAF)
        depth = 0
        while len(moving) and depth != self.max_depth:
            node = at[moving]
            goes_left = (
                features[moving // len(roots), self.pixel[node]] <= self.threshold[node]
            )
            at[moving] = child = np.where(goes_left, self.left[node], self.right[node])
            moving = moving[self.left[child] != LEAF]
            depth += 1
        return at.reshape(len(features), len(roots))

    def tree_probabilities(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the class shares in the leaf of each row."""
        for leaf in self.leaves(features).T:
            counts = self.class_counts[leaf].astype(np.float64)
            yield counts / counts.sum(axis=1, keepdims=True)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The mean of the trees' probabilities, which is not a count of votes."""
        return sum(self.tree_probabilities(features)) / len(self.roots)


def _node_keys(tree_no: np.ndarray, node_no: np.ndarray) -> np.ndarray:
    return (tree_no.astype(np.int64) << 32) + node_no

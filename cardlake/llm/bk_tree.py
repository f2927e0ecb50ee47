"""BK-trees of 64-bit fingerprints under the Hamming distance (Burkhard and Keller, 1973).

Each node keys its children by their distance to it, and every value in a child's subtree is at that distance.
A tree is serialized as the list of its distinct values, root first, plus the index of each value's parent.
Multiple trees are built or searched together, level by level, with vectorized operations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of nodes that one batch of probes can visit.
_MAX_VISITS = 2**19

# An edge of distance d is bit d - 1 of its node's bitmask. Entry d selects all edges up to distance d.
_EDGE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


class BKForest:
    """One BK-tree per list in ``members``. Node indices are global across trees and index into ``values``."""

    def __init__(self, members: pa.Array, parents: pa.Array | None = None):
        """Build the trees by inserting the members in order, or restore them from ``parents``."""
        self.values, sizes = _flatten_lists(members)
        self._offsets = np.concatenate([[0], np.cumsum(sizes)])
        self._roots = np.repeat(self._offsets[:-1], sizes)
        children = np.flatnonzero(self._roots != np.arange(len(self.values)))
        self._parents = (
            self._insert(children)
            if parents is None
            else self._roots + _flatten_lists(parents)[0]
        )

        parent_nodes = self._parents[children]
        distances = self._distances(self.values[children], parent_nodes)
        order = np.lexsort([distances, parent_nodes])
        self._children = children[order]
        self._first_child = np.searchsorted(
            parent_nodes[order], np.arange(len(self.values))
        )
        self._edges = np.zeros(len(self.values), np.uint64)
        np.add.at(
            self._edges,
            parent_nodes,
            _EDGE_MASKS[distances] ^ _EDGE_MASKS[distances - 1],
        )

    def parents(self) -> pa.Array:
        """Return the index of each member's parent, as one list per tree. A root is its own parent."""
        return pa.ListArray.from_arrays(
            self._offsets.astype(np.int32),
            (self._parents - self._roots).astype(np.int32),
        )

    def within(
        self, probes: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Search each probe's tree, yielding the indices of probes and nodes at most ``radius`` bits apart.

        By the triangle inequality, only edges within ``radius`` of the probe's distance to a node can lead to matches.
        """
        batch_size = max(_MAX_VISITS // np.diff(self._offsets).max(initial=1), 1)
        for start in range(0, len(probes), batch_size):
            probe_indices = np.arange(start, min(start + batch_size, len(probes)))
            nodes = self._offsets[tree_indices[probe_indices]]
            matches = []
            while len(nodes):
                distances = self._distances(probes[probe_indices], nodes)
                is_match = distances <= radius
                matches.append(np.stack([probe_indices[is_match], nodes[is_match]]))
                nodes, child_counts = self._children_between(
                    nodes, distances - radius, distances + radius
                )
                probe_indices = np.repeat(probe_indices, child_counts)
            yield np.hstack(matches)

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert nodes and return the parent array. The first node to reach a free edge takes it; the rest descend."""
        parents = self._roots.copy()
        while len(pending):
            edge_keys = parents[pending] * len(_EDGE_MASKS) + self._distances(
                self.values[pending], parents[pending]
            )
            _, first_indices, inverse_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            inserted_nodes = pending[first_indices[inverse_indices]]
            is_pending = inserted_nodes != pending
            pending = pending[is_pending]
            parents[pending] = inserted_nodes[is_pending]
        return parents

    def _children_between(
        self, nodes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the children at distances ``low`` to ``high`` (inclusive) from each node, and their count per node."""
        edges = self._edges[nodes]
        starts, ends = [
            _popcount(edges & _EDGE_MASKS.take(limit, mode="clip"))
            for limit in (low - 1, high)
        ]
        counts = ends - starts
        offsets = np.repeat(self._first_child[nodes] + ends - np.cumsum(counts), counts)
        return self._children[offsets + np.arange(len(offsets))], counts

    def _distances(self, values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _popcount(values ^ self.values[nodes])


def find_spanning_edges(
    forest: BKForest, probes: pa.Array, radius: int
) -> pa.RecordBatch:
    """Search each tree for its probes and return ``src, dst`` edges that span the connected components of the matches.

    There is at most one edge per value, so the output for a cluster of near-duplicates is linear, not quadratic.
    """
    probe_values, sizes = _flatten_lists(probes)
    values, value_indices = np.unique(
        np.concatenate([probe_values, forest.values]), return_inverse=True
    )
    labels = np.arange(len(values))
    for probe_indices, nodes in forest.within(
        probe_values, np.repeat(np.arange(len(sizes)), sizes), radius
    ):
        _union_components(
            labels,
            value_indices[probe_indices],
            value_indices[len(probe_values) + nodes],
        )
    non_roots = np.flatnonzero(labels != np.arange(len(values)))
    return pa.record_batch({"src": values[non_roots], "dst": values[labels[non_roots]]})


def _union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place. On entry and exit, every label is the lowest index in its component."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)

"""Maximum inner product search between two blocks of vectors, using dual-tree traversal of cover trees.

The bounds are from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from dataclasses import dataclass, field

import numpy as np

# Factor by which the covering radius shrinks from a node to its children.
BASE = 1.3
# In high dimensions, reaching that radius can require one child per point. Fan-out is capped here, and each child
# records its actual covering radius.
MAX_CHILDREN = 8
# Safety margin for floating-point error in a bound, relative to the maximum possible score.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A ball of the given ``radius`` centred on one of its points. ``reach`` is the maximum norm of its ``rows``."""

    rows: slice
    centre: np.ndarray
    length: float
    radius: float
    reach: float
    children: list["Node"] = field(default_factory=list)

    def best_possible(self, other: "Node") -> float:
        """Return an upper bound on the inner product between any point of this node and any point of ``other``."""
        slack = (
            self.radius * other.length
            + other.radius * self.length
            + self.radius * other.radius
        )
        norm_bound = self.reach * other.reach
        return (
            min(self.centre @ other.centre + slack, norm_bound)
            + _TOLERANCE * norm_bound
        )


class CoverTree:
    """A cover tree over one or more vectors and their IDs, reordered so a node's rows are contiguous, centre first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 256):
        self.ids = ids.copy()
        self.vectors = vectors.copy()
        self.root = self._node(0, len(ids))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.rows.stop - node.rows.start > leaf_rows:
                node.children = self._split(node)
                stack += node.children

    def _node(self, start: int, stop: int) -> Node:
        points = self.vectors[start:stop]
        norms = _row_norms(points)
        return Node(
            slice(start, stop),
            points[0].copy(),
            norms[0],
            _row_norms(points - points[0]).max(),
            norms.max(),
        )

    def _split(self, node: Node) -> list[Node]:
        """Split a node by farthest-first traversal from its centre, up to the target radius or ``MAX_CHILDREN``."""
        points = self.vectors[node.rows]
        distances = _row_norms(points - node.centre)
        assignments = np.zeros(len(points), np.int64)
        for child in range(1, MAX_CHILDREN):
            if distances.max() <= node.radius / BASE:
                break
            new_distances = _row_norms(points - points[distances.argmax()])
            assignments[new_distances < distances] = child
            distances = np.minimum(distances, new_distances)
        if not assignments.any():
            # All points are identical, so split them in half.
            assignments[len(assignments) // 2 :] = 1
        order = np.lexsort((distances, assignments))
        self.ids[node.rows], self.vectors[node.rows] = (
            self.ids[node.rows][order],
            points[order],
        )
        stops = node.rows.start + np.cumsum(np.bincount(assignments))
        return [
            self._node(start, stop)
            for start, stop in zip([node.rows.start, *stops[:-1]], stops, strict=True)
        ]


class DualTreeSearch:
    """Find the top ``k`` candidates for each query, excluding its own ID. Ties are broken by the smaller ID.

    Attributes:
        ids, scores: One row per query, in query tree order. Unfilled slots have a score of negative infinity.
        products: Number of inner products computed.
    """

    def __init__(self, queries: CoverTree, candidates: CoverTree, k: int):
        self._queries = queries
        self._candidates = candidates
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scores = np.full(self.ids.shape, -np.inf, queries.vectors.dtype)
        self.products = 0
        stack = [(np.inf, queries.root, candidates.root)]
        while stack:
            bound, query_node, candidate_node = stack.pop()
            if bound < self.scores[query_node.rows, -1].min():
                continue
            if candidate_node.children and (
                not query_node.children or candidate_node.radius >= query_node.radius
            ):
                child_pairs = [(query_node, child) for child in candidate_node.children]
            elif query_node.children:
                child_pairs = [(child, candidate_node) for child in query_node.children]
            else:
                self._compare(query_node.rows, candidate_node.rows)
                continue
            # Visit the most promising pair first, since its scores help prune the others.
            child_pairs.sort(key=lambda pair: pair[0].centre @ pair[1].centre)
            stack += [
                (query.best_possible(candidate), query, candidate)
                for query, candidate in child_pairs
            ]

    def _compare(self, query_rows: slice, candidate_rows: slice) -> None:
        ids = self._candidates.ids[candidate_rows]
        scores = (
            self._queries.vectors[query_rows]
            @ self._candidates.vectors[candidate_rows].T
        )
        scores[self._queries.ids[query_rows, None] == ids] = -np.inf
        self.products += scores.size
        meets_cutoff = scores >= self.scores[query_rows, -1:]
        query_indices = np.flatnonzero(meets_cutoff.any(axis=1))
        candidate_mask = meets_cutoff.any(axis=0)
        rows = query_rows.start + query_indices
        all_ids = np.hstack(
            [self.ids[rows], np.tile(ids[candidate_mask], (len(rows), 1))]
        )
        all_scores = np.hstack(
            [self.scores[rows], scores[query_indices][:, candidate_mask]]
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, : self.ids.shape[1]]
        self.ids[rows], self.scores[rows] = (
            np.take_along_axis(values, top_k, 1) for values in (all_ids, all_scores)
        )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

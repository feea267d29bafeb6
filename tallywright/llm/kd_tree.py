"""A KD-tree over integer points (Bentley, 1975) with best-first maximum inner product search.

Nodes are stored in heap order: node ``i`` has children ``2i`` and ``2i + 1``. The search is vectorized across queries.
In each step every query expands its own node with the highest upper bound, so a step is just a few matrix operations.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Sums of integer products are exact in float32 and float64 up to these magnitudes.
EXACT_IN_SINGLES = 2.0**24
EXACT_IN_DOUBLES = 2.0**53


def split_at_medians(points: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Split each node at the median of its widest dimension and return the row indices of each leaf, left to right."""
    leaves = [np.arange(len(points))]
    while len(points) > max(leaf_size, 2) * len(leaves):
        children = []
        for rows in leaves:
            node_points = points[rows]
            split_dim = (
                node_points.max(axis=0).astype(float) - node_points.min(axis=0)
            ).argmax()
            children += np.split(
                rows[np.argpartition(node_points[:, split_dim], len(rows) // 2)],
                [len(rows) // 2],
            )
        leaves = children
    return leaves


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products between all queries and points, clamping results to the int64 range."""
    left = queries.astype(float)
    right = points.astype(float)
    is_exact = np.abs(left) @ np.abs(right).T < EXACT_IN_DOUBLES
    scores = np.where(is_exact, left @ right.T, 0).astype(np.int64)
    for row in np.flatnonzero(~is_exact.all(axis=1)):
        bigint_scores = points[~is_exact[row]].astype(object) @ queries[row].astype(
            object
        )
        scores[row, ~is_exact[row]] = bigint_scores.clip(LOWEST, HIGHEST)
    return scores


@dataclass
class Leaders:
    """The running top-k results per query, best first. Slots not yet ``found`` hold the threshold score and id."""

    scores: np.ndarray
    ids: np.ndarray
    found: np.ndarray

    @classmethod
    def above(
        cls, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int
    ) -> "Leaders":
        scores, ids = (
            np.repeat(threshold[:, None], k, axis=1)
            for threshold in (threshold_scores, threshold_ids)
        )
        return cls(scores, ids, np.zeros(scores.shape, bool))

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``query_indices`` gives the query that each candidate belongs to."""
        affected = np.unique(query_indices)
        k = self.scores.shape[1]
        found = np.append(np.ones(len(query_indices), bool), self.found[affected])
        query_indices = np.append(query_indices, affected.repeat(k))
        scores = np.append(scores, self.scores[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort([ids, ~scores, query_indices])
        best = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected], self.found[affected] = (
            scores[best],
            ids[best],
            found[best],
        )


class KdTree:
    """A KD-tree in which leaf ``i`` holds ``points[bounds[i]:bounds[i + 1]]``. The leaf count must be a power of two.

    Each node stores the tight bounding box and the maximum squared norm of its points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, bounds: np.ndarray):
        self.ids = ids
        self.points = points
        self.bounds = bounds
        self.n_leaves, self.scanned = len(bounds) - 1, 0
        float_points = points.astype(float)
        self.lows, self.highs = self._by_node(np.minimum, float_points), self._by_node(
            np.maximum, float_points
        )
        self.squares = self._by_node(np.maximum, np.vecdot(float_points, float_points))

    def _by_node(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        levels = [reducer.reduceat(values, self.bounds[:-1])]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])

    def upper_bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return, for each float64 query, an upper bound on the score of any point in the corresponding node.

        The bound is the minimum of the best bounding box corner's score and ``(|q|^2 + |x|^2 - |q - x|^2) / 2``, using
        the node's maximum norm and the distance from the query to the box. A margin is added to cover rounding error.
        """
        lows, highs = self.lows[nodes], self.highs[nodes]
        squared_norms = np.vecdot(queries, queries) + self.squares[nodes]
        gaps = queries - queries.clip(lows, highs)
        corner_scores = np.vecdot(queries, np.where(queries > 0, highs, lows))
        return (
            np.minimum(corner_scores, (squared_norms - np.vecdot(gaps, gaps)) / 2)
            + squared_norms * queries.shape[1] * 2.0**-40
        )

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, top_k: Leaders
    ) -> None:
        """Update ``top_k`` in place with this tree's points, skipping those that match the query's excluded id.

        A query terminates once the upper bound of its best open node is below its kth score. Each open node is stored
        in the column of its leftmost leaf, so a single matrix holds the priority queues of all queries.
        """
        float_queries = queries.astype(float)
        active = np.arange(len(queries))
        nodes = np.ones((len(queries), self.n_leaves), np.int32)
        priorities = np.full(nodes.shape, -np.inf)
        priorities[:, 0] = self.upper_bounds(float_queries, nodes[:, 0])
        scanner = _LeafScanner(self, queries, excluded_ids, top_k)
        while len(active):
            slots = priorities[active].argmax(axis=1)
            can_improve = (
                np.maximum(priorities[active, slots], LOWEST)
                >= top_k.scores[active, -1]
            )
            can_improve &= priorities[active, slots] > -np.inf
            active = active[can_improve]
            slots = slots[can_improve]
            popped = nodes[active, slots]
            at_leaf = popped >= self.n_leaves
            priorities[active[at_leaf], slots[at_leaf]] = -np.inf
            scanner.visit(active[at_leaf], slots[at_leaf])

            query_indices = active[~at_leaf]
            parents = popped[~at_leaf]
            parent_slots = slots[~at_leaf]
            half_widths = self.n_leaves >> np.frexp(parents)[1]
            for side in (0, 1):
                children = 2 * parents + side
                columns = parent_slots + side * half_widths
                nodes[query_indices, columns] = children
                priorities[query_indices, columns] = self.upper_bounds(
                    float_queries[query_indices], children
                )


class _LeafScanner:
    """Scores queries against the leaves they reach, using the narrowest dtype that gives exact results."""

    def __init__(
        self,
        tree: KdTree,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        top_k: Leaders,
    ):
        self.tree = tree
        self.barred = excluded_ids
        self.leaders = top_k
        max_score = np.sqrt(
            np.square(queries, dtype=float).sum(axis=1).max(initial=0) * tree.squares[1]
        )
        dtype = (
            np.float32
            if max_score < EXACT_IN_SINGLES
            else np.float64 if max_score < EXACT_IN_DOUBLES / 2 else np.int64
        )
        self.queries = queries.astype(dtype)
        self.points = tree.points.astype(dtype)

    def visit(self, query_indices: np.ndarray, leaves: np.ndarray) -> None:
        order = np.argsort(leaves)
        offsets = np.flatnonzero(np.diff(leaves[order], prepend=-1, append=-1)).tolist()
        if candidates := [
            self._contenders(query_indices[order[a:b]], leaves[order[a]])
            for a, b in pairwise(offsets)
        ]:
            self.leaders.admit(*map(np.concatenate, zip(*candidates, strict=True)))

    def _contenders(
        self, query_indices: np.ndarray, leaf: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = slice(*self.tree.bounds[leaf : leaf + 2])
        queries = self.queries[query_indices]
        points = self.points[rows]
        thresholds = self.leaders.scores[query_indices, -1]
        scores = (
            inner_products(queries, points)
            if points.dtype == np.int64
            else queries @ points.T
        )
        self.tree.scanned += scores.size
        query_pos, point_pos = np.divmod(
            np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None]),
            len(points),
        )
        matched_queries = query_indices[query_pos]
        scores = scores[query_pos, point_pos].astype(np.int64)
        ids = self.tree.ids[rows][point_pos]
        qualifies = (scores > thresholds[query_pos]) | (
            ids <= self.leaders.ids[matched_queries, -1]
        )
        if self.barred is not None:
            qualifies &= ids != self.barred[matched_queries]
        return matched_queries[qualifies], scores[qualifies], ids[qualifies]

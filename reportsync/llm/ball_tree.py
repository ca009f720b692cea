"""Exact maximum inner product search in one shard of integer vectors, using branch and bound on a ball tree.

For a given query, the score of any vector in a ball is bounded above by the centre's score plus the radius
times the query's norm (Ram and Gray, "Maximum inner-product search using cone trees", 2012).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128

LOWEST_SCORE = int(np.iinfo(np.int64).min)
HIGHEST = int(np.iinfo(np.int64).max)
# Bounds are computed in floating point, so pad them by a relative tolerance well above any rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    reach: float
    lowest_id: int
    rows: np.ndarray
    children: tuple[_BallNode, ...]


class TopK:
    """The top ``k`` (score, id) pairs for each query in a batch, ordered by score descending, then id ascending.

    All slots are initialised to the query's threshold, the kth best result from other shards, so that
    pruning can start immediately.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(column, k, axis=1) for column in self._bar)

    def beat_kth(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        return _ranks_higher(
            scores, ids, self.scores[query_indices, -1:], self.ids[query_indices, -1:]
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates, given as parallel arrays of query index, score and id, into the top k."""
        updated_queries = np.unique(query_indices)
        k = self.ids.shape[1]
        candidate_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices]
        )
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort((ids, ~scores, candidate_queries))
        top_indices = order[
            np.searchsorted(candidate_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of each result that ranks above the initial threshold."""
        above_threshold = _ranks_higher(self.scores, self.ids, *self._bar)
        return (
            np.nonzero(above_threshold)[0],
            self.scores[above_threshold],
            self.ids[above_threshold],
        )


class BallTree:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._ball(np.argsort(ids), leaf_size)

    def search(
        self, queries: np.ndarray, top_k: TopK, excluded_ids: np.ndarray | None = None
    ) -> int:
        """Update ``top_k`` in place for a batch of queries and return the number of inner products computed.

        Nodes are visited best-first by their highest upper bound. Each node tracks the queries whose kth
        score it could still beat, and is pruned when none remain.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        heap, tie_breaker, num_scored = [], count(), 0

        def push_node(node: _BallNode, active: np.ndarray) -> None:
            bounds = np.floor(points[active] @ node.centre + norms[active] * node.reach)
            heapq.heappush(
                heap, (-bounds.max(), next(tie_breaker), node, active, bounds)
            )

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            bounds = np.maximum(bounds, LOWEST_SCORE)[:, None]
            active = active[top_k.beat_kth(active, bounds, node.lowest_id)[:, 0]]
            if not len(active):
                continue
            for child in node.children:
                push_node(child, active)
            if not node.children:
                if norms[active].max() * self._longest < 2**52:
                    scores = (points[active] @ self._points[node.rows].T).astype(
                        np.int64
                    )
                else:
                    exact_scores = (
                        queries[active].astype(object)
                        @ self._vectors[node.rows].astype(object).T
                    )
                    scores = exact_scores.clip(LOWEST_SCORE, HIGHEST).astype(np.int64)
                ids = self._ids[node.rows]
                is_candidate = top_k.beat_kth(active, scores, ids)
                if excluded_ids is not None:
                    is_candidate &= excluded_ids[active, None] != ids
                query_idx, row_idx = np.nonzero(is_candidate)
                top_k.admit(active[query_idx], scores[query_idx, row_idx], ids[row_idx])
                num_scored += scores.size
        return num_scored

    def _ball(self, rows: np.ndarray, leaf_size: int) -> _BallNode:
        """Build a subtree by splitting the rows in half along the axis between two distant points.

        Identical vectors are split by id, so the depth stays O(log n).
        """
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(
                self._ball(half, leaf_size) for half in np.array_split(sorted_rows, 2)
            )
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        return _BallNode(centre, radius, self._ids[rows].min(), rows, children)


def _ranks_higher(
    scores: np.ndarray,
    ids: np.ndarray | int,
    other_scores: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))

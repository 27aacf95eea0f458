"""A kd-tree index over Gaussian random projections for maximum inner product search.

Vectors are first mapped onto the unit sphere, where a larger inner product means a smaller
distance. Under ``m`` Gaussian projections, a squared distance is scaled by a chi-square variable
with ``m`` degrees of freedom. The search stops once the projected squared distance to every
unvisited vector exceeds that distribution's ``confidence`` quantile times the current k-th squared
distance. The probability of missing a closer vector is then at most ``1 - confidence``
(Sun et al., "SRS", VLDB 2014).
"""

from __future__ import annotations

import math

import numpy as np

from starloom.llm.arrays import positions_in_row, run_offsets

LEAF_SIZE = 64
# Rounding error may reorder inner products within this tolerance, relative to the vector norms.
ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile for even degrees of freedom, where the CDF is a finite sum."""
    if degrees < 2 or degrees % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs an even number of projections and a confidence between 0 and 1"
        )
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        terms = ((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        is_below = 1 - math.exp(-middle / 2) * sum(terms) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


class Projection:
    """A random projection into ``count`` dimensions for vectors with norm at most ``max_norm``."""

    def __init__(self, max_norm: float, count: int, confidence: float, seed: int):
        self.longest = max_norm
        self.count = count
        self._seed = seed
        self._quantile = chi_square_quantile(confidence, count)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self._axes(vectors)

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self._axes(queries)[:-1]
        )

    def reach(self, norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius needed to improve on ``scores``, given query norms."""
        return self._quantile * (
            2 - 2 * scores / (norms * self.longest) + ROUNDING_TOLERANCE
        )

    def _axes(self, vectors: np.ndarray) -> np.ndarray:
        return np.random.default_rng(self._seed).normal(
            size=(vectors.shape[1] + 1, self.count)
        )


def squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point, or from a single point, to each bounding box."""
    deltas = points - np.clip(points, low, high)
    return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """A balanced kd-tree in which node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, points: np.ndarray):
        self.first_leaf = 1 << ((len(points) - 1) // LEAF_SIZE).bit_length()
        self.rows = {1: np.arange(len(points))}
        self._low, self._high = np.zeros((2, 2 * self.first_leaf, points.shape[1]))
        self._axis, self._cut = np.zeros(self.first_leaf, np.int64), np.zeros(
            self.first_leaf
        )
        for node in range(1, 2 * self.first_leaf):
            node_points = points[self.rows[node]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.first_leaf:
                self._axis[node] = node_points.var(axis=0).argmax()
                axis_values = node_points[:, self._axis[node]]
                self._cut[node] = np.median(axis_values)
                sorted_rows = self.rows.pop(node)[
                    np.argsort(axis_values, kind="stable")
                ]
                self.rows[2 * node], self.rows[2 * node + 1] = np.array_split(
                    sorted_rows, 2
                )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Traverse the splits and return the zero-based leaf index for each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.first_leaf.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self._axis[nodes]] > self._cut[nodes])
        return nodes - self.first_leaf

    def squared_gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its node's bounding box."""
        return squared_gaps(points, self._low[nodes], self._high[nodes])


class ProjectedIndex:
    """An index over finite, non-zero vectors with distinct ids.

    ``verified`` counts the exact inner products computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(projection.of_vectors(vectors))
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for each query, excluding the query's own id.

        Scores below a query's entry in ``min_scores`` are ignored, and unfilled slots score -inf.
        All queries run as one batched best-first search: each keeps a queue of unvisited nodes and
        expands the nearest ones, expanding more on each iteration.
        """
        top_k = _TopKCandidates(
            query_ids, queries, min_scores, k, self._projection.longest
        )
        points = self._projection.of_queries(queries)
        norms = np.linalg.norm(queries, axis=1)
        query = np.arange(len(queries))
        node = np.ones(len(queries), np.int64)
        sq_dist = self._tree.squared_gaps(points, node)
        limit = 1.0
        while len(query):
            order = np.lexsort((sq_dist, query))
            query = query[order]
            node = node[order]
            sq_dist = sq_dist[order]
            expand = positions_in_row(np.diff(run_offsets(query))) < limit
            is_leaf = node >= self._tree.first_leaf
            self._verify(top_k, query[expand & is_leaf], node[expand & is_leaf])

            child_query = np.repeat(query[expand & ~is_leaf], 2)
            children = np.add.outer(2 * node[expand & ~is_leaf], [0, 1]).ravel()
            query = np.append(query[~expand], child_query)
            node = np.append(node[~expand], children)
            sq_dist = np.append(
                sq_dist[~expand], self._tree.squared_gaps(points[child_query], children)
            )
            in_range = (
                sq_dist <= self._projection.reach(norms, top_k.scores[:, -1])[query]
            )
            query = query[in_range]
            node = node[in_range]
            sq_dist = sq_dist[in_range]
            limit = limit * 1.3
        return top_k.ids, np.where(
            top_k.scores >= min_scores[:, None], top_k.scores, -np.inf
        )

    def _verify(
        self, top_k: _TopKCandidates, query: np.ndarray, leaf: np.ndarray
    ) -> None:
        """Score each leaf exactly against the queries that visited it and update ``top_k``."""
        order = np.argsort(leaf, kind="stable")
        offsets, candidates = run_offsets(leaf[order]), []
        for start, end in zip(offsets, offsets[1:]):
            query_rows = query[order[start:end]]
            rows = self._tree.rows[leaf[order[start]]]
            candidates.append(
                top_k.improvements(query_rows, self._ids[rows], self._vectors[rows])
            )
            self.verified += len(query_rows) * len(rows)
        if candidates:
            top_k.admit(*map(np.concatenate, zip(*candidates)))


class _TopKCandidates:
    """The running top-k candidates per query, sorted by score with ties broken by smaller id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        max_norm: float,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._ceiling = np.linalg.norm(queries, axis=1) * max_norm
        self.scores = np.repeat(np.nextafter(min_scores, -np.inf)[:, None], k, axis=1)
        self.ids = np.zeros((len(queries), k), np.int64)

    def improvements(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each pair that beats its query's k-th result."""
        threshold = (
            self.scores[query_rows, -1] - ROUNDING_TOLERANCE * self._ceiling[query_rows]
        )
        row, column = np.nonzero(
            self._queries[query_rows] @ vectors.T >= threshold[:, None]
        )
        query, ids = query_rows[row], ids[column]
        # Matmul rounding varies by position. Recompute per pair so identical vectors tie exactly.
        scores = (self._queries[query] * vectors[column]).sum(axis=1)
        kth_score = self.scores[query, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (
            ids < self.ids[query, -1]
        )
        is_better &= ids != self._query_ids[query]
        return query[is_better], ids[is_better], scores[is_better]

    def admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        k = self.scores.shape[1]
        query = np.append(np.repeat(changed, k), query)
        ids = np.append(self.ids[changed], ids)
        scores = np.append(self.scores[changed], scores)
        order = np.lexsort((ids, -scores, query))
        top_indices = order[
            positions_in_row(np.diff(run_offsets(query[order]))) < k
        ].reshape(-1, k)
        self.ids[changed], self.scores[changed] = ids[top_indices], scores[top_indices]

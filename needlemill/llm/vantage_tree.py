"""An array-backed vantage-point tree (Yianilos, 1993) with batched k-nearest-neighbor search."""

from typing import NamedTuple

import numpy as np

LEAF_POINTS = 64
ROUNDING_TOLERANCE = 1e-10


class VantageTree(NamedTuple):
    """Points in tree order, and internal nodes in heap order.

    Each node covers a contiguous range of points. The first half lies within the node's radius of
    its vantage point, and the second half lies at or beyond that radius.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray) -> VantageTree:
    """Build a tree by median splits, using the point farthest from each centroid as the vantage."""
    n_internal = (1 << ((len(ids) - 1) // LEAF_POINTS).bit_length()) - 1
    order = np.argsort(ids)
    node_ranges = [(0, len(ids))]
    vantages = np.empty((n_internal, points.shape[1]))
    radii = np.empty(n_internal)
    for node in range(n_internal):
        start, end = node_ranges[node]
        members = points[order[start:end]]
        middle = (start + end) // 2
        vantages[node] = members[_distances(members, members.mean(axis=0)).argmax()]
        distances = _distances(members, vantages[node])
        distance_order = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][distance_order]
        radii[node] = distances[distance_order[middle - start]]
        node_ranges += [(start, middle), (middle, end)]
    return VantageTree(ids[order], points[order], vantages, radii)


class TreeSearch:
    """Finds the ``k`` nearest neighbors of each query, excluding the point with the query's id.

    A subtree is pruned if ``factor`` times its triangle-inequality lower bound exceeds the query's
    current k-th distance. Each returned distance is thus at most ``factor`` times the true distance
    at that rank, and a factor of 1 gives an exact search. ``max_distances`` holds the k-th
    distances already found in other trees, which cap the search radius.

    Attributes:
        distances: neighbor distances per query, ascending; infinite if too few points were found.
        ids: the corresponding neighbor ids; ties are broken by the smaller id.
        n_compared: the number of query-point pairs compared in the leaves.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        max_distances: np.ndarray | float = np.inf,
    ):
        self._limits = np.full(len(queries), max_distances)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        # Follow each query's path to its own leaf first, so the second pass has a good bound.
        all_rows = np.arange(len(queries))
        on_path = np.ones(len(queries), bool)
        for path_only in (True, False):
            self._visit(
                0,
                0,
                len(tree.ids),
                all_rows,
                np.zeros(len(queries)),
                on_path,
                path_only,
            )

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
        on_path: np.ndarray,
        path_only: bool,
    ) -> None:
        active = (
            on_path if path_only else lower_bounds * self._factor <= self._limits[rows]
        )
        rows = rows[active]
        lower_bounds = lower_bounds[active]
        on_path = on_path[active]
        if len(rows) == 0:
            return
        if node >= len(self._tree.radii):
            self._scan(rows[on_path == path_only], slice(start, end))
            return
        radius = self._tree.radii[node]
        middle = (start + end) // 2
        distances = _distances(self._queries[rows], self._tree.vantages[node])
        margin = distances - radius
        tolerance = ROUNDING_TOLERANCE * (distances + radius)
        inner = np.maximum(lower_bounds, margin - tolerance), on_path & (margin < 0)
        outer = np.maximum(lower_bounds, -margin - tolerance), on_path & (margin >= 0)
        self._visit(2 * node + 1, start, middle, rows, *inner, path_only)
        self._visit(2 * node + 2, middle, end, rows, *outer, path_only)

    def _scan(self, rows: np.ndarray, leaf: slice) -> None:
        """Prefilter a leaf with a matrix product, then compute exact distances for candidates."""
        queries = self._queries[rows]
        points = self._tree.points[leaf]
        ids = self._tree.ids[leaf]
        self.n_compared += len(rows) * len(ids)
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        sq_lower_bounds = sq_norms * (1 - ROUNDING_TOLERANCE) - 2 * queries @ points.T
        is_candidate = sq_lower_bounds <= np.square(self._limits[rows, None])
        is_candidate &= self._query_ids[rows, None] != ids
        rows = rows[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]

        exact_distances = np.full(is_candidate.shape, np.inf)
        query_idx, point_idx = np.nonzero(is_candidate)
        exact_distances[is_candidate] = _distances(
            self._queries[rows[query_idx]], points[point_idx]
        )
        distances = np.hstack([self.distances[rows], exact_distances])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, exact_distances.shape)])
        top_k = np.lexsort([ids, distances])[:, : self.ids.shape[1]]
        self.distances[rows] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self._limits[rows] = np.minimum(self._limits[rows], self.distances[rows, -1])


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))

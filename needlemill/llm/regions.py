"""Partition a vector space by nearest pivot and find the regions a query must search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CELLS_PER_STEP = 1 << 20
# Error bound for distances computed by matrix multiplication, relative to the vector norms.
DOT_PRODUCT_TOLERANCE = 1e-5


class Regions(NamedTuple):
    """A Voronoi partition: each point belongs to the region of its nearest pivot.

    Attributes:
        ids: the id of each region.
        pivots: the pivot vectors, one row per region.
    """

    ids: np.ndarray
    pivots: np.ndarray

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the region id of each point."""
        nearest = [distances.argmin(axis=1) for _, distances in self._distances(points)]
        return self.ids[np.concatenate(nearest)]

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query's row index with every region that may contain a point within its radius.

        A point is no farther from its own pivot than from the query's pivot. By the triangle
        inequality, its distance to the query is therefore at least half the difference between the
        query's distances to the two pivots.
        """
        scale = (
            np.linalg.norm(queries, axis=1) + np.linalg.norm(self.pivots, axis=1).max()
        )
        margins = 2 * radii + DOT_PRODUCT_TOLERANCE * (scale + radii)
        pairs = []
        for rows, distances in self._distances(queries):
            is_pruned = distances > (distances.min(axis=1) + margins[rows])[:, None]
            pairs.append(np.argwhere(~is_pruned) + [rows.start, 0])
        rows, region_indices = np.concatenate(pairs).T
        return rows, self.ids[region_indices]

    def _distances(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield point-to-pivot distance matrices in chunks of bounded size."""
        chunk_size = CELLS_PER_STEP // len(self.ids) + 1
        pivot_sq_norms = np.square(self.pivots).sum(axis=1)
        for start in range(0, len(points), chunk_size):
            rows = slice(start, start + chunk_size)
            sq_norm_sums = np.square(points[rows]).sum(axis=1)[:, None] + pivot_sq_norms
            yield rows, np.sqrt(
                np.maximum(sq_norm_sums - 2 * points[rows] @ self.pivots.T, 0)
            )

"""Lloyd's k-means algorithm from initial centres, using partial aggregates (see ``fitting``)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from modelyard.operators.blocks import Sums
from modelyard.operators.fitting import Fit

TOLERANCE = 1e-4
MAX_ITERATIONS = 2_000

# Up to this many products per point, computing distances directly is faster than matrix
# multiplication. Both methods select the same centre.
_MAX_DIRECT_PRODUCTS = 255

# Process rows in chunks that fit in the CPU cache.
_VALUES_PER_CHUNK = 2**16


@dataclass(frozen=True, eq=False)
class Clusters:
    """Cluster centres with the count, coordinate sums and cost of their assigned points."""

    centers: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    @classmethod
    def empty(cls, centers: np.ndarray) -> Clusters:
        """Create clusters with no assigned points."""
        return cls(centers, *cluster_sums(centers, centers[:0]))

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its current centre if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.divide(self.sums, sizes, out=self.centers.copy(), where=sizes > 0)

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its nearest centre (inertia)."""
        return float(self.costs.sum())


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance."""
    method = (
        _nearest_by_differences
        if centers.size <= _MAX_DIRECT_PRODUCTS
        else _nearest_by_matmul
    )
    return method(points, centers)


def cluster_sums(
    centers: np.ndarray, points: np.ndarray, weights: np.ndarray | None = None
) -> Sums:
    """Compute per-cluster ``sizes``, ``sums`` and ``costs`` for optionally weighted points."""
    labels, distances = nearest(points, centers)
    if weights is not None:
        points, distances = points * weights[:, None], distances * weights
    k = len(centers)
    if points.shape[1] <= k:
        sums = np.column_stack([np.bincount(labels, column, k) for column in points.T])
    else:
        sums = np.array(
            [points[labels == i].sum(axis=0, dtype=np.float64) for i in range(k)]
        )
    return np.bincount(labels, weights, k), sums, np.bincount(labels, distances, k)


def assign_once(centers: np.ndarray) -> Fit[Clusters]:
    """Assign every point to its nearest centre in a single pass."""
    return Clusters(centers, *(yield partial(cluster_sums, centers)))


def iterate_until_converged(
    centers: np.ndarray,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> Fit[Clusters]:
    """Update centres until none shifts by more than ``tolerance``, up to ``max_iterations``."""
    clusters = yield from assign_once(centers)
    for _ in range(max_iterations):
        means = clusters.means
        max_shift = np.linalg.norm(means - clusters.centers, axis=1).max()
        if max_shift > 0:
            clusters = yield from assign_once(means)
        if not max_shift > tolerance:
            break
    return clusters


def _nearest_by_differences(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    columns = np.ascontiguousarray(points.T, dtype=np.float64)
    label_type = np.min_scalar_type(len(centers)).type
    labels = np.zeros(len(points), dtype=label_type)
    min_dists = np.full(len(points), np.inf)
    for i, center in enumerate(centers):
        distances = np.square(columns - center[:, None]).sum(axis=0)
        # Indices only increase, so np.maximum is equivalent to a masked assignment and much faster.
        np.maximum(labels, (distances < min_dists) * label_type(i), out=labels)
        np.minimum(min_dists, distances, out=min_dists)
    return labels.astype(np.intp), min_dists


def _nearest_by_matmul(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find nearest centres by matmul, using direct distances for ties within rounding error."""
    origin = np.median(centers, axis=0)
    scaled_centers = -2 * (centers - origin).T
    sq_norms = np.square(centers - origin).sum(axis=1)
    rtol = 16 * (centers.shape[1] + 2) * np.finfo(np.float64).eps
    labels = np.empty(len(points), dtype=np.intp)
    min_dists = np.empty(len(points))
    ambiguous = np.empty(len(points), dtype=bool)
    for chunk in _chunk_slices(len(points), max(centers.shape)):
        scores = (points[chunk] - origin) @ scaled_centers
        scores += sq_norms
        labels[chunk] = best = scores.argmin(axis=1)
        offsets = points[chunk] - centers[best]
        min_dists[chunk] = np.einsum("ij,ij->i", offsets, offsets)
        cutoff = scores[np.arange(len(best)), best] + rtol * (
            min_dists[chunk] + sq_norms.max()
        )
        ambiguous[chunk] = np.count_nonzero(scores <= cutoff[:, None], axis=1) != 1
    if ambiguous.any():
        labels[ambiguous], min_dists[ambiguous] = _nearest_by_differences(
            points[ambiguous], centers
        )
    return labels, min_dists


def _chunk_slices(num_rows: int, width: int) -> Iterator[slice]:
    chunk_size = max(_VALUES_PER_CHUNK // width, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )

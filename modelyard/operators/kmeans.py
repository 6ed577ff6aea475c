"""Euclidean k-means with automatic centroid initialization.

A single random initialization often converges to a poor local optimum, and each restart on a large
table takes many passes. Instead, two passes summarize the table as a few hundred weighted means.
The restarts run on that summary, and only the best result is refined on the full table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import ConvergenceError
from modelyard.functions.sampling import DEFAULT_SEED
from modelyard.operators.blocks import Blocks, Sums, cached_blocks
from modelyard.operators.execution import stored
from modelyard.operators.fitting import Fit, run_fit_loop, run_fit, run_fits
from modelyard.operators.lloyd import (
    Clusters,
    assign_once,
    nearest,
    iterate_until_converged,
)
from modelyard.operators.matrices import DerivedColumn, replace_features
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import inline_table

MIN_SUMMARY_POINTS = 512
SUMMARY_POINTS_PER_CLUSTER = 8
RESTARTS = 24
MAX_REPAIRS = 100


@dataclass(frozen=True)
class ClusteringResult:
    """The input rows with ``cluster`` and ``squared_distance``, plus a per-cluster summary."""

    members: DataFrame
    centers: DataFrame


def fit_kmeans(
    points: DataFrame,
    features: Column | str,
    cluster_counts: Sequence[int],
    *,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clusters]:
    """Fit k-means on finite vectors for each k, sharing passes over the data between fits.

    Centroids are sorted by their coordinates and no cluster is empty, so there are fewer than k
    only if there are fewer than k distinct points. The cost never increases with k. Empty input
    returns an empty dict.
    """
    k_values = sorted(set(cluster_counts))
    if not k_values or k_values[0] < 1:
        raise ValueError(
            f"numbers of clusters must be positive, got {list(cluster_counts)}"
        )
    with cached_blocks(points, features) as blocks:
        if not blocks.rows:
            return {}
        sample_size = max(MIN_SUMMARY_POINTS, SUMMARY_POINTS_PER_CLUSTER * k_values[-1])
        candidates = _sample_distinct_points(blocks, sample_size)
        summary = run_fit(blocks, assign_once(candidates))
        rng = np.random.default_rng(seed)
        fits = [
            _fit_nonempty_clusters(
                _select_initial_centers(summary, k, rng), k, candidates
            )
            for k in k_values
        ]
        models = dict(zip(k_values, run_fits(blocks, fits)))
        for prev_k, k in zip(k_values, k_values[1:]):
            if models[k].cost > models[prev_k].cost:
                models[k] = run_fit(
                    blocks,
                    _fit_nonempty_clusters(models[prev_k].centers, k, candidates),
                )
    return models


def fit_predict_kmeans(
    rows: DataFrame, key: str, k: int, *, seed: int = DEFAULT_SEED
) -> ClusteringResult:
    """Cluster rows by ``features``, numbering clusters from 0 in order of their minimum ``key``."""
    with stored(rows) as rows:
        clusters = fit_kmeans(rows, "features", [k], seed=seed).get(k)
        assignment = DerivedColumn(
            "struct<cluster int, squared_distance double>",
            partial(_assign_clusters, clusters),
        )
        assigned_df = checkpoint(replace_features(rows, {"place": assignment}))
    assigned_df = assigned_df.select("*", "place.*").drop("place")
    stats_df = assigned_df.groupBy("cluster").agg(
        F.min(key), F.count("*"), F.sum("squared_distance")
    )
    cluster_stats = sorted(stats_df.collect(), key=lambda row: row[1])
    total_cost = sum(cost for *_, cost in cluster_stats)
    centers = [
        (cluster_id, clusters.means[index].tolist(), size, cost, total_cost)
        for cluster_id, (index, _, size, cost) in enumerate(cluster_stats)
    ]
    cluster_order = F.lit([index for index, *_ in cluster_stats]).cast("array<int>")
    cluster_id = (F.array_position(cluster_order, F.col("cluster")) - 1).cast("int")
    schema = (
        "cluster int, center array<double>, points long, cost double, total_cost double"
    )
    return ClusteringResult(
        assigned_df.withColumn("cluster", cluster_id),
        inline_table(rows.sparkSession, centers, schema),
    )


def _assign_clusters(clusters: Clusters, points: np.ndarray) -> pa.Array:
    index, _ = nearest(points, clusters.centers)
    offsets = points - clusters.means[index]
    fields = [index.astype(np.int32), np.einsum("ij,ij->i", offsets, offsets)]
    return pa.StructArray.from_arrays(fields, ["cluster", "squared_distance"])


def _sample_distinct_points(blocks: Blocks, count: int) -> np.ndarray:
    """Sample the distinct points with the lowest hashes, regardless of order or partitioning."""

    def merge_samples(left: Sums, right: Sums) -> Sums:
        return _lowest_hash_points(count, np.vstack([*left, *right]))

    return blocks.total(partial(_lowest_hash_points, count), combine=merge_samples)[0]


def _lowest_hash_points(count: int, points: np.ndarray) -> Sums:
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same value.
    points = points.astype(np.float64) + 0.0
    axis_multipliers = pd.util.hash_array(np.arange(points.shape[1])) | 1
    hashes = pd.util.hash_array(points.ravel()).reshape(points.shape) @ axis_multipliers
    return (points[np.unique(hashes, return_index=True)[1][:count]],)


def _select_initial_centers(
    summary: Clusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    is_nonempty = summary.sizes > 0
    points = summary.means[is_nonempty]
    weights = summary.sizes[is_nonempty].astype(np.float64)
    inits = (_kmeans_plus_plus(points, weights, k, rng) for _ in range(RESTARTS))
    runs = (
        run_fit_loop(
            iterate_until_converged(init), lambda agg_fn: agg_fn(points, weights)
        )
        for init in inits
    )
    return min(runs, key=lambda clusters: clusters.cost).centers


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    center_indices, sampling_weights = [], weights
    while len(center_indices) < k and 0 < sampling_weights.sum() < np.inf:
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * nearest(points, points[center_indices])[1]
    return points[center_indices]


def _fit_nonempty_clusters(
    centers: np.ndarray, k: int, candidates: np.ndarray
) -> Fit[Clusters]:
    """Run Lloyd's algorithm until there are k non-empty clusters with sorted centroids.

    A missing or empty cluster is reseeded with the candidate farthest from the other centroids.
    """
    for _ in range(MAX_REPAIRS):
        while len(centers) < min(k, len(candidates)):
            centers = np.vstack(
                [centers, candidates[nearest(candidates, centers)[1].argmax()]]
            )
        clusters = yield from iterate_until_converged(_sort_centers(centers))
        if clusters.sizes.all() and np.array_equal(
            clusters.centers, _sort_centers(clusters.centers)
        ):
            return clusters
        centers = clusters.centers[clusters.sizes > 0]
    raise ConvergenceError(
        f"no {k} sorted centres with points were found in {MAX_REPAIRS} tries"
    )


def _sort_centers(centers: np.ndarray) -> np.ndarray:
    return centers[np.lexsort(centers.T[::-1])]

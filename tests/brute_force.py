"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter
from fractions import Fraction
from hashlib import md5
from itertools import combinations, groupby

import numpy as np

from tests.tables import read_rows


def group_rows(rows, key_func) -> list[tuple]:
    """Group rows into ``(key, rows)`` pairs, preserving input order."""
    groups = {}
    for row in rows:
        groups.setdefault(key_func(row), []).append(row)
    return list(groups.items())


def percent(count: int, total: int) -> float | None:
    return 100 * count / total if total else None


def key_hash(key: int) -> int:
    return int(md5(f"12345:{key}".encode()).hexdigest()[:8], 16)


def in_sample(key: int, fraction: float) -> bool:
    return key_hash(key) / 2**32 < fraction


def complete_images(data_dir: str, table_name: str) -> tuple[list, list, np.ndarray]:
    """Return the IDs, labels and pixels of images with no null pixels."""
    rows = [row for row in read_rows(data_dir, table_name) if None not in row[4:]]
    pixels = np.array([row[4:] for row in rows], dtype=np.int64).reshape(-1, 784)
    return [row[0] for row in rows], [row[3] for row in rows], pixels


def labelled_images(data_dir: str, table_name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and pixels of complete images with a non-null label."""
    _, labels, pixels = complete_images(data_dir, table_name)
    labelled_indices = [i for i, label in enumerate(labels) if label is not None]
    return np.array([labels[i] for i in labelled_indices]), pixels[labelled_indices]


def valid_readings(data_dir: str) -> list[tuple]:
    """Return the deduplicated rows of ``point_readings`` that have finite coordinates."""
    rows_by_id = {row[0]: row for row in read_rows(data_dir, "point_readings")}
    return [
        row
        for row in rows_by_id.values()
        if all(_is_finite(value) for value in row[2:4])
    ]


def positions(rows: list[tuple]) -> np.ndarray:
    return np.array([row[2:4] for row in rows]).reshape(-1, 2)


def valid_lifetimes(data_dir: str) -> list[tuple]:
    return [
        (subject, cohort, time, event_flag, features)
        for subject, cohort, time, event_flag, features in read_rows(
            data_dir, "lifetimes"
        )
        if _is_finite(time) and time > 0 and event_flag in (0, 1)
        if len(features or []) == 2 and all(map(_is_finite, features))
    ]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - center).sum(axis=1) for center in centers]
    )


def lloyd(points: np.ndarray, centers: np.ndarray) -> list[tuple]:
    """Run Lloyd's k-means algorithm and return each cluster's centroid x and y, size and cost."""
    for _ in range(2000):
        labels = squared_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[labels == i].mean(0) if i in labels else old
                for i, old in enumerate(centers)
            ]
        )
        max_shift, centers = (
            np.linalg.norm(new_centers - centers, axis=1).max(),
            new_centers,
        )
        if max_shift <= 1e-4:
            break
    distances = squared_distances(points, centers)
    labels = distances.argmin(axis=1)
    return [
        (
            *center.tolist(),
            int(np.sum(labels == i)),
            float(distances[labels == i, i].sum()),
        )
        for i, center in enumerate(centers)
    ]


def gini_tree(
    labels: np.ndarray, features: np.ndarray, max_depth: int, path: str = ""
) -> list[tuple]:
    """Fit a decision tree on binarized pixels using exact Gini impurity and return its nodes."""

    def weighted_impurity(subset: np.ndarray) -> Fraction:
        return len(subset) - Fraction(
            sum(n * n for n in Counter(subset.tolist()).values()), len(subset)
        )

    if len(labels) == 0:
        return []
    counts = Counter(labels.tolist())
    majority_label = min(counts, key=lambda label: (-counts[label], label))
    splits = [
        (
            sum(
                weighted_impurity(labels[features[:, pixel] == side])
                for side in (False, True)
            ),
            pixel,
        )
        for pixel in np.flatnonzero(
            features.any(axis=0) & ~features.all(axis=0)
        ).tolist()
    ]
    if (
        len(path) == max_depth
        or not splits
        or min(splits)[0] >= weighted_impurity(labels)
    ):
        return [(path, None, len(labels), majority_label, counts[majority_label])]
    right_mask = features[:, min(splits)[1]]
    return [
        (path, min(splits)[1], len(labels), majority_label, counts[majority_label]),
        *gini_tree(labels[~right_mask], features[~right_mask], max_depth, path + "L"),
        *gini_tree(labels[right_mask], features[right_mask], max_depth, path + "R"),
    ]


def network_layers(units: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build per-layer weights and biases from ``(layer, unit, bias, weights)`` rows."""
    layers = [
        list(layer) for _, layer in groupby(sorted(units), key=lambda unit: unit[0])
    ]
    return [
        (np.array([u[3] for u in layer]), np.array([u[2] for u in layer]))
        for layer in layers
    ]


def network_outputs(
    layers: list[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray
) -> np.ndarray:
    for weights, biases in layers[:-1]:
        inputs = 1 / (1 + np.exp(-np.clip(inputs @ weights.T + biases, -500, 500)))
    exp_logits = np.exp(inputs @ layers[-1][0].T + layers[-1][1])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def weibull_log_likelihood(rows: list[tuple], parameters: np.ndarray) -> float:
    """Return the log-likelihood of ``valid_lifetimes`` rows given intercept, coefficients and log scale."""
    intercept, *coefficients, log_scale = parameters
    total = 0.0
    for *_, time, observed, features in rows:
        z = (math.log(time) - intercept - np.dot(coefficients, features)) / math.exp(
            log_scale
        )
        total += observed * (z - log_scale - math.log(time)) - math.exp(z)
    return total


def has_weibull_maximum(rows: list[tuple[int, int, int, int]]) -> bool:
    """Check whether the Weibull maximum likelihood estimate exists.

    Each row holds small integers: the event flag, two features and the log time.

    No maximum exists if the likelihood is non-decreasing along some direction, i.e. one that
    preserves every event's hazard, increases no censored row's hazard and does not decrease the
    shape. If any such direction exists, one of them is normal to three of these constraints.
    """
    constraints = np.array([[1, *row[1:]] for row in rows] + [[0, 0, 0, -1]])
    is_event = np.array([row[0] == 1 for row in rows] + [False])
    if not is_event.any() or np.linalg.matrix_rank(constraints) < 4:
        return False
    triples = np.array(list(combinations(constraints, 3)))
    normals = np.rint(
        [(-1) ** i * np.linalg.det(np.delete(triples, i, 2)) for i in range(4)]
    )
    slopes = constraints @ np.hstack([normals, -normals])
    return not np.any(
        slopes.any(0) & (slopes <= 0).all(0) & (slopes[is_event] == 0).all(0)
    )


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)

"""Streaming k-means that tracks drift by exponentially decaying the weight of older points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.centers import MAX_CENTERS, Centers, assign
from modelyard.operators.execution import collect_bounded
from modelyard.sources.tables import small_table

DEFAULT_DECAY = 0.5
STATE_SCHEMA = "center_no int, points long, x double, y double, weight double"


@dataclass(frozen=True, eq=False)
class DecayedCenters:
    """Centers with decayed point counts (``weights``) and the last batch's counts (``points``)."""

    centers: Centers
    weights: np.ndarray
    points: np.ndarray

    @classmethod
    def start(cls, centers: Centers) -> DecayedCenters:
        """Initialize with zero weights, so a center's first points fully determine its position."""
        num_centers = len(centers.numbers)
        return cls(
            centers, np.zeros(num_centers), np.zeros(num_centers, dtype=np.int64)
        )

    @classmethod
    def from_table(cls, state: DataFrame) -> DecayedCenters:
        """Restore the state serialized by ``to_table``."""
        rows = collect_bounded(state, MAX_CENTERS, "centres").sort_by("center_no")
        return cls(
            Centers.from_table(rows),
            rows["weight"].to_numpy(),
            rows["points"].to_numpy(),
        )

    def to_table(self) -> pa.Table:
        """Serialize the state as one ``STATE_SCHEMA`` row per center."""
        rows = zip(
            self.centers.numbers, self.points, *self.centers.places.T, self.weights
        )
        return small_table(rows, STATE_SCHEMA)

    def absorb(
        self, counts: np.ndarray, sums: np.ndarray, decay: float
    ) -> DecayedCenters:
        """Return the state updated with a batch's per-center point counts and coordinate sums.

        Weights are decayed, then each center moves to the weighted mean of its previous position
        and its newly assigned points. An empty batch applies no decay.
        """
        decayed_weights = self.weights * (decay if counts.any() else 1.0)
        coords = np.divide(
            decayed_weights[:, None] * self.centers.places + sums,
            (decayed_weights + counts)[:, None],
            out=self.centers.places.copy(),
            where=counts[:, None] > 0,
        )
        return DecayedCenters(
            Centers(self.centers.numbers, coords), decayed_weights + counts, counts
        )

    def absorb_points(self, points: DataFrame, decay: float) -> DecayedCenters:
        """Run one update step on a batch of points with finite coordinates."""
        center_ids = self.centers.numbers
        counts = np.zeros(len(center_ids), dtype=np.int64)
        sums = np.zeros((len(center_ids), 2))
        by_center = assign(points, self.centers).groupBy("center_no")
        totals = by_center.agg(F.count("*"), F.sum("x"), F.sum("y")).toArrow()
        assigned_ids, assigned_counts, *axis_sums = (
            column.to_numpy() for column in totals.columns
        )
        indices = np.searchsorted(center_ids, assigned_ids)
        counts[indices], sums[indices] = assigned_counts, np.column_stack(axis_sums)
        return self.absorb(counts, sums, decay)

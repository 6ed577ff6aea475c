"""Cluster assignment and evaluation. 2D points are processed entirely in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import check_model
from modelyard.functions.numeric import is_finite
from modelyard.operators.execution import collect_bounded
from modelyard.operators.lloyd import nearest
from modelyard.operators.matrices import DerivedColumn, replace_features, to_matrix
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import inline_table, small_table

MAX_CENTERS = 10_000
MAX_FUSED_CENTERS = 16

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centers: ascending IDs in ``numbers`` and one coordinate row each in ``places``."""

    numbers: tuple[int, ...]
    places: np.ndarray

    def __post_init__(self) -> None:
        check_model(len(self.numbers) > 0, "the clustering has no centres")
        check_model(
            self.places.shape[:-1] == (len(self.numbers),),
            "each centre needs one place",
        )
        check_model(np.all(np.diff(self.numbers) > 0), "centre numbers must ascend")
        check_model(np.isfinite(self.places).all(), "a centre is not finite")

    @classmethod
    def from_table(cls, table: pa.Table) -> Centers:
        """Build centers from a table with ``center_no`` and either ``x``/``y`` or ``center``."""
        table = table.sort_by("center_no")
        is_2d = "center" not in table.column_names
        coords = (
            np.column_stack([table["x"], table["y"]])
            if is_2d
            else to_matrix(table["center"])
        )
        return cls(tuple(table["center_no"].to_pylist()), coords)

    def to_table(self) -> pa.Table:
        """Convert the centers to an Arrow table that ``from_table`` can read."""
        if self.dimension == 2:
            return small_table(self.rows(), "center_no int, x double, y double")
        return small_table(
            zip(self.numbers, self.places), "center_no int, center array<double>"
        )

    @property
    def dimension(self) -> int:
        """The number of coordinates per center."""
        return self.places.shape[1]

    def nearest(self, total_centers: int | None = None) -> Column:
        """Return a struct of the nearest center's ``squared_distance`` and ``center_no``.

        The result is null for rows without finite coordinates, and ties go to the lowest ID.
        The centers are inlined as literals, so no join is needed. ``total_centers`` is the
        number of centers across all models evaluated in the same projection.
        """
        candidates = (
            f"struct({_squared_distance(x, y)} AS squared_distance, {center_no} AS center_no)"
            for center_no, x, y in self.rows()
        )
        return _min_over_centers(candidates, total_centers or len(self.numbers))

    def place_of(self, center_no: Column) -> tuple[Column, Column]:
        """Look up the x and y coordinates of the given center."""
        index = F.array_position(F.lit(list(self.numbers)), center_no).cast("int")
        x, y = (F.element_at(F.lit(axis), index) for axis in self.places.T.tolist())
        return x, y

    def rows(self) -> list[tuple[int, float, float]]:
        """Return a ``(center_no, x, y)`` tuple for each center."""
        check_model(
            self.dimension == 2, "points in the plane need centres in the plane"
        )
        return [
            (center_no, x, y)
            for center_no, (x, y) in zip(self.numbers, self.places.tolist())
        ]


def has_position() -> Column:
    """Check whether ``x`` and ``y`` are both finite."""
    return is_finite("x") & is_finite("y")


def distinct_points(readings: DataFrame) -> DataFrame:
    """Keep readings with finite coordinates and deduplicate redeliveries by ``point_id``."""
    return readings.filter(has_position()).dropDuplicates(["point_id"])


def assign(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest center's ``center_no``, ``squared_distance`` and ``distance``.

    All three are null for points without finite coordinates.
    """
    return (
        points.withColumn("_nearest", centers.nearest())
        .select(*points.columns, "_nearest.center_no", "_nearest.squared_distance")
        .withColumn("distance", F.sqrt("squared_distance"))
    )


def assign_features(vectors: DataFrame, centers: Centers) -> DataFrame:
    """Replace ``features`` with the nearest center's ``center_no`` and ``squared_distance``.

    Feature vectors may have any dimension, but must be finite and all the same length.
    """
    center_ids = np.array(centers.numbers, dtype=np.int32)
    coords = centers.places

    def find_nearest_centers(features: np.ndarray) -> pa.Array:
        index, distances = nearest(features, coords)
        fields = [center_ids[index], distances]
        return pa.StructArray.from_arrays(fields, ["center_no", "squared_distance"])

    nearest_col = DerivedColumn(
        "struct<center_no int, squared_distance double>", find_nearest_centers
    )
    return (
        replace_features(vectors, {"_nearest": nearest_col})
        .select("*", "_nearest.*")
        .drop("_nearest")
    )


def cluster_costs(points: DataFrame, models: dict[int, Centers]) -> DataFrame:
    """Compute the point count and cost per model and center in a single pass over the points."""
    schema = "model_id long, center_no int, x double, y double"
    rows = [
        (model_id, *row) for model_id, model in models.items() for row in model.rows()
    ]
    centers = inline_table(points.sparkSession, rows, schema)
    nearest_by_model = F.array([model.nearest(len(rows)) for model in models.values()])
    typed_nearest = nearest_by_model.cast(
        "array<struct<squared_distance: double, center_no: int>>"
    )
    costs = (
        points.select(typed_nearest.alias("by_model"))
        .select(F.posexplode_outer("by_model").alias("place", "nearest"))
        .groupBy("place", "nearest.center_no")
        .agg(
            F.count("*").alias("points"),
            F.sum("nearest.squared_distance").alias("cost"),
        )
        .withColumn("model_id", F.get(F.lit(list(models)).cast("array<long>"), "place"))
        .drop("place")
    )
    return (
        centers.join(costs, ["model_id", "center_no"], "left")
        .fillna(0, ["points", "cost"])
        .withColumn("model_cost", F.sum("cost").over(Window.partitionBy("model_id")))
    )


def radius_quantiles(assignments: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Approximate each cluster's distance-to-center percentiles using a mergeable sketch."""
    radii = F.percentile_approx(
        "distance", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    radius_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "radii")
    return (
        assignments.groupBy("center_no")
        .agg(radii.alias("radii"), F.count("*").alias("points"))
        .select(
            "center_no",
            F.explode(radius_by_percentile).alias("pct", "radius"),
            "points",
        )
    )


def silhouettes(assignments: DataFrame) -> DataFrame:
    """Compute per-cluster and overall mean silhouette scores using squared Euclidean distance.

    Pairwise distances are not needed: the mean squared distance from a point to a cluster's
    members equals its squared distance to their centroid plus their variance.
    """
    assignments = checkpoint(assignments.select("center_no", "x", "y"))
    cluster_stats = assignments.groupBy("center_no").agg(
        F.count("*").alias("size"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        (F.var_pop("x") + F.var_pop("y")).alias("variance"),
    )
    intra_exprs = ["DOUBLE(NULL)"]
    inter_exprs = ["DOUBLE(NULL)"]
    for cluster in collect_bounded(cluster_stats, MAX_CENTERS, "clusters").to_pylist():
        center_no, size, x, y, variance = cluster.values()
        mean_dist = f"({_squared_distance(x, y)} + DOUBLE('{variance!r}'))"
        inter_exprs.append(f"if(center_no <> {center_no}, {mean_dist}, NULL)")
        if size > 1:
            intra_exprs.append(
                f"if(center_no = {center_no}, {mean_dist} * {size} / {size - 1}, NULL)"
            )

    intra_dist = F.col("own")
    inter_dist = F.col("other")
    silhouette = F.zeroifnull(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
    )
    distances = {
        "own": _min_over_centers(intra_exprs, len(inter_exprs)),
        "other": _min_over_centers(inter_exprs, len(inter_exprs)),
    }
    per_cluster = (
        assignments.withColumns(distances)
        .groupBy("center_no")
        .agg(F.count("*").alias("points"), F.avg(silhouette).alias("silhouette"))
    )
    global_window = Window.partitionBy()
    weighted_sum = F.sum(F.col("points") * F.col("silhouette")).over(global_window)
    return per_cluster.withColumn(
        "overall_silhouette", weighted_sum / F.sum("points").over(global_window)
    )


def _squared_distance(x: float, y: float) -> str:
    dx = f"(x - DOUBLE('{x!r}'))"
    dy = f"(y - DOUBLE('{y!r}'))"
    return f"{dx} * {dx} + {dy} * {dy}"


def _min_over_centers(center_exprs: Iterable[str], total_centers: int) -> Column:
    """Return the non-null minimum of per-center SQL expressions for rows with finite coordinates.

    With many centers, the coordinate check deliberately uses a higher-order function. This opts
    the projection out of whole-stage codegen, which would emit one method too large to compile.
    """
    args_sql = ", ".join(center_exprs)
    if total_centers <= MAX_FUSED_CENTERS:
        return F.when(has_position(), F.expr(f"least({args_sql}, NULL)"))
    return F.when(
        F.forall(F.array("x", "y"), is_finite), F.expr(f"array_min(array({args_sql}))")
    )

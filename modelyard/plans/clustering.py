"""K-means clustering jobs for text files, point readings, images and embeddings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import is_finite_vector
from modelyard.functions.sampling import in_sample
from modelyard.operators.centers import Centers, assign_features, cluster_costs
from modelyard.operators.execution import cached, ensure_parallelism, stored
from modelyard.operators.images import NUM_PIXELS
from modelyard.operators.kmeans import fit_kmeans, fit_predict_kmeans
from modelyard.operators.lines import parse_vectors
from modelyard.operators.lloyd import Clusters, nearest
from modelyard.operators.selection import preview
from modelyard.plans.inputs import read_all_images, read_complete_images, points
from modelyard.sources.files import read_lines, write_lines
from modelyard.sources.models import load_centers, save_centers
from modelyard.sources.storage import Folder, output_folder, scratch_folder
from modelyard.sources.tables import inline_table, read_table

DEFAULT_PROBE = (30.0, 10.5)
PREVIEW_POINTS = 5
EMBEDDING_DIMENSION = 64

_ASSIGNED_IMAGE_SCHEMA = (
    "dataset string, image_id long, cluster int, squared_distance double, cost double"
)


def cluster_text_files(
    spark: SparkSession,
    path: str,
    k: int,
    *,
    probe: Sequence[float] = DEFAULT_PROBE,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on text files of comma-separated points and predict the cluster of ``probe``.

    Points must have the same dimension as the probe. Returns one row per cluster, ordered by
    centre coordinates, with the total cost. Writes this result to ``report``, the centres to
    ``model``, five parsed points to ``preview`` and invalid lines to ``quarantine``. If ``strict``
    is set, an invalid line fails the job instead.
    """
    output = output_folder(spark, out_dir)
    is_valid = F.col("status") == "ok"
    parsed = parse_vectors(read_lines(spark, path), dimension=len(probe), strict=strict)
    with cached(parsed) as lines:
        rejected_count = output.deliver(
            "quarantine", lines.filter(~is_valid).drop("features")
        ).count()
        valid_points = lines.filter(is_valid).select("line", "features")
        output.publish(
            "preview", preview(valid_points, [F.xxhash64("line")], PREVIEW_POINTS)
        )
        clusters = fit_kmeans(valid_points, "features", [k]).get(k)

    rows = []
    if clusters is not None:
        save_centers(_to_numbered_centers(clusters), output / "model")
        (probe_cluster,), _ = nearest(
            np.array([probe], dtype=np.float64), clusters.centers
        )
        rows = [
            (
                cluster_id,
                center,
                size,
                clusters.cost,
                cluster_id == probe_cluster,
                clusters.sizes.sum(),
                rejected_count,
            )
            for cluster_id, (center, size) in enumerate(
                zip(clusters.centers, clusters.sizes)
            )
        ]
    schema = (
        "cluster int, center array<double>, points long, cost double, holds_probe boolean, "
        "total_points long, rejected_lines long"
    )
    return output.deliver("report", inline_table(spark, rows, schema).coalesce(1))


def cluster_vectors(
    vectors: DataFrame, k: int, dimension: int, out_dir: str | None = None
) -> Centers | None:
    """Fit k-means on finite ``features`` of the given dimension; return None if there are none.

    Writes the centres to ``model``, invalid rows to ``set_aside`` and row counts to ``counts``.
    A rerun reuses the saved model instead of refitting.
    """
    output = output_folder(vectors.sparkSession, out_dir)
    valid_vectors = _quarantine_invalid_vectors(vectors, dimension, output)
    if not (output / "model").exists():
        if not (clusters_by_k := fit_kmeans(valid_vectors, "features", [k])):
            return None
        with (output / "model").staged() as staging:
            save_centers(_to_numbered_centers(clusters_by_k[k]), staging)
    return load_centers(output.spark, (output / "model").path)


def assign_vectors(
    vectors: DataFrame, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign ``features`` to the nearest saved centre, with ``squared_distance`` and total ``cost``.

    Writes assigned rows to ``assignments`` and row counts to ``counts``. Rows that are not finite
    vectors of the model's dimension are written to ``set_aside``.
    """
    output = output_folder(vectors.sparkSession, out_dir)
    centers = load_centers(output.spark, model_dir)
    valid_vectors = _quarantine_invalid_vectors(vectors, centers.dimension, output)
    assignments = output.deliver("assignments", assign_features(valid_vectors, centers))
    return assignments.withColumn(
        "cost", assignments.agg(F.sum("squared_distance")).scalar()
    )


def assign_text_files(
    spark: SparkSession, path: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``assign_vectors`` to text files with one comma-separated vector per line."""
    parsed = parse_vectors(read_lines(spark, path)).drop("status")
    with cached(parsed):
        return assign_vectors(parsed, model_dir, out_dir)


def points_kmeans_job(
    spark: SparkSession, data_dir: str, *, k: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Export the point lines as text files, cluster them and report centres, sizes and cost."""
    with scratch_folder(spark) as scratch:
        export_path = (scratch / "points").path
        write_lines(
            ensure_parallelism(read_table(spark, data_dir, "point_lines"), "line_id"),
            export_path,
        )
        report = cluster_text_files(spark, export_path, k, out_dir=out_dir)
    x, y = (F.get("center", axis).alias(name) for axis, name in enumerate("xy"))
    return report.select("cluster", x, y, *report.columns[2:])


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, *, cluster_counts: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Cluster the readings for each candidate k and report centres and cost for model selection."""
    clusters_by_k = fit_kmeans(points(spark, data_dir), _position(), cluster_counts)
    rows = [
        (k, cluster_id, *center, size, clusters.cost, clusters.sizes.sum())
        for k, clusters in clusters_by_k.items()
        for cluster_id, (center, size) in enumerate(
            zip(clusters.centers, clusters.sizes)
        )
    ]
    schema = "k int, cluster int, x double, y double, points long, cost double, total_points long"
    return inline_table(spark, rows, schema)


def kmeans_sampled_fit(
    spark: SparkSession, data_dir: str, *, k: int = 3, fraction: float = 0.2
) -> DataFrame:
    """Fit k-means on a sample of the readings for speed, then evaluate it on all readings."""
    readings = points(spark, data_dir)
    clusters_by_k = fit_kmeans(
        readings.filter(in_sample("point_id", fraction)), _position(), [k]
    )
    models = {
        model_id: _to_numbered_centers(clusters)
        for model_id, clusters in clusters_by_k.items()
    }
    sample_size = int(clusters_by_k[k].sizes.sum()) if clusters_by_k else 0
    return cluster_costs(readings, models).select(
        F.col("center_no").alias("cluster"),
        "x",
        "y",
        "points",
        F.col("model_cost").alias("cost"),
        F.lit(sample_size).cast("long").alias("sample_points"),
        F.sum("points").over(Window.partitionBy("model_id")).alias("total_points"),
    )


def digit_image_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Cluster the training images on pixels only and return the assignments with their labels.

    Writes ``centers`` with the per-cluster and total cost.
    """
    images = read_complete_images(spark, data_dir, "digit_train")
    clustering = fit_predict_kmeans(
        images.select("image_id", "label", "features"), "image_id", k
    )
    output_folder(spark, out_dir).publish("centers", clustering.centers)
    return clustering.members


def embedding_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Cluster the valid embeddings and return each one's distance to its cluster centre.

    Writes ``centers`` with the per-cluster and total cost.
    """
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite_vector("embedding", EMBEDDING_DIMENSION))
        .select("vec_id", F.col("embedding").alias("features"))
    )
    clustering = fit_predict_kmeans(vectors, "vec_id", k)
    output_folder(spark, out_dir).publish("centers", clustering.centers)
    return clustering.members


def vectors_kmeans_assign_job(
    spark: SparkSession, data_dir: str, *, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Cluster the training images, then reload the model to assign all images and compute cost.

    Writes the ``cluster_vectors`` outputs under ``fit`` and the ``assign_vectors`` outputs under
    ``train`` and ``test``.
    """
    output = output_folder(spark, out_dir)

    def read_vectors(dataset: str) -> DataFrame:
        images = read_all_images(spark, data_dir, f"digit_{dataset}")
        return images.select(F.lit(dataset).alias("dataset"), "image_id", "features")

    with stored(read_vectors("train")) as train, stored(read_vectors("test")) as test:
        if cluster_vectors(train, k, NUM_PIXELS, (output / "fit").path) is None:
            return inline_table(spark, [], _ASSIGNED_IMAGE_SCHEMA)
        model_dir = (output / "fit" / "model").path
        train_assignments = assign_vectors(train, model_dir, (output / "train").path)
        test_assignments = assign_vectors(test, model_dir, (output / "test").path)
    return train_assignments.unionByName(test_assignments).withColumnRenamed(
        "center_no", "cluster"
    )


def _quarantine_invalid_vectors(
    vectors: DataFrame, dimension: int, out: Folder
) -> DataFrame:
    is_valid = is_finite_vector("features", dimension)
    out.publish("set_aside", vectors.filter(~is_valid))
    counts = vectors.agg(
        F.count_if(is_valid).alias("used"), F.count_if(~is_valid).alias("set_aside")
    )
    out.publish("counts", counts)
    return vectors.filter(is_valid)


def _to_numbered_centers(clusters: Clusters) -> Centers:
    return Centers(tuple(range(len(clusters.centers))), clusters.centers)


def _position() -> Column:
    return F.array("x", "y")

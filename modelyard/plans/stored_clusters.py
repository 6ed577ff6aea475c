"""Jobs that apply, evaluate and refit stored k-means models on the point readings.

Unless noted otherwise, jobs use the latest model and only readings with finite coordinates.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import StaleOutputError
from modelyard.functions.numeric import utc_day
from modelyard.operators.blocks import cached_blocks
from modelyard.operators.centers import (
    Centers,
    assign,
    cluster_costs,
    radius_quantiles,
    silhouettes,
)
from modelyard.operators.fading import DEFAULT_DECAY, STATE_SCHEMA, DecayedCenters
from modelyard.operators.fitting import MAX_ROWS_PER_TASK, Fit, fit_per_group, run_fit
from modelyard.operators.lloyd import Clusters, assign_once, iterate_until_converged
from modelyard.operators.selection import top_per_group
from modelyard.plans.inputs import points
from modelyard.sources.models import (
    load_centers,
    load_clusterings,
    get_latest_model_id,
    save_centers,
)
from modelyard.sources.storage import NumberedTables, checkpoint, output_folder
from modelyard.sources.tables import inline_table, read_table


def kmeans_assign(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each reading's nearest center and distance, or nulls without valid coordinates."""
    readings = read_table(spark, data_dir, "point_readings").dropDuplicates(
        ["point_id"]
    )
    assigned = assign(readings, load_centers(spark, model_dir or data_dir))
    return assigned.select("point_id", "center_no", "distance")


def kmeans_cost(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the sum of squared distances per cluster for every stored model."""
    return cluster_costs(
        points(spark, data_dir), load_clusterings(spark, model_dir or data_dir)
    )


def kmeans_silhouette(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute each cluster's mean silhouette score to evaluate cluster separation."""
    return silhouettes(_load_and_assign_points(spark, data_dir, model_dir))


def kmeans_outliers(
    spark: SparkSession, data_dir: str, *, rows: int = 100, model_dir: str | None = None
) -> DataFrame:
    """Return the readings farthest from the center in each cluster."""
    assigned = _load_and_assign_points(spark, data_dir, model_dir)
    outliers = top_per_group(
        assigned, ["center_no"], [F.desc("distance"), "point_id"], rows
    )
    return outliers.select("center_no", "place", "point_id", "source_id", "distance")


def cluster_radius_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate distance-to-center percentiles per cluster, for use as outlier thresholds."""
    return radius_quantiles(
        _load_and_assign_points(spark, data_dir, model_dir), percents
    )


def kmeans_refine(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit the model, warm-starting from its stored centers to keep cluster IDs stable.

    Writes the new centers to ``model`` with the next ``model_id``.
    """
    initial = load_centers(spark, model_dir or data_dir)
    with cached_blocks(points(spark, data_dir), F.array("x", "y")) as blocks:
        if blocks.rows:
            refined = run_fit(blocks, iterate_until_converged(initial.places))
        else:
            refined = Clusters.empty(initial.places)
    next_id = (
        get_latest_model_id(read_table(spark, model_dir or data_dir, "model_centers"))
        + 1
    )
    model_folder = output_folder(spark, out_dir) / "model"
    save_centers(Centers(initial.numbers, refined.centers), model_folder, next_id)
    center_shifts = np.linalg.norm(refined.centers - initial.places, axis=1)
    return inline_table(
        spark,
        zip(
            initial.numbers,
            *refined.centers.T,
            center_shifts,
            refined.sizes,
            refined.costs,
        ),
        "center_no int, x double, y double, moved double, points long, cost double",
    )


def kmeans_per_source(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit the model independently for each source, regardless of its row count."""
    initial = load_centers(spark, model_dir or data_dir)
    center_ids = initial.numbers
    initial_coords = initial.places

    def refit() -> Fit[Sequence[tuple]]:
        refined = yield from iterate_until_converged(initial_coords)
        return list(zip(center_ids, *refined.centers.T, refined.sizes, refined.costs))

    return fit_per_group(
        checkpoint(points(spark, data_dir).select("source_id", "x", "y")),
        "source_id",
        F.array("x", "y"),
        refit,
        "center_no int, x double, y double, points long, cost double",
        max_rows_per_task=max_rows_per_task,
    )


def kmeans_daily_update(
    spark: SparkSession,
    data_dir: str,
    *,
    decay: float = DEFAULT_DECAY,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the centers incrementally per UTC day, decaying older days' weights to track drift.

    Writes each day's centers and weights to ``days``, keyed by days since 1970-01-01. A rerun
    resumes after the last saved day. If the reading count for that day or an earlier one has
    changed, every subsequent state is stale and the job raises ``StaleOutputError``.
    """
    snapshots = NumberedTables(output_folder(spark, out_dir) / "days", "day_no")
    readings = points(spark, data_dir).withColumn(
        "day_no", F.unix_date(utc_day("seen_at"))
    )
    if (last_saved_day := snapshots.last()) is None:
        state = DecayedCenters.start(load_centers(spark, model_dir or data_dir))
        is_pending = F.isnotnull("day_no")
    else:
        _check_daily_counts_unchanged(
            readings.filter(F.col("day_no") <= last_saved_day), snapshots
        )
        state = DecayedCenters.from_table(snapshots.read(last_saved_day))
        is_pending = F.col("day_no") > last_saved_day

    with cached_blocks(
        readings.filter(is_pending), F.array("x", "y"), "day_no"
    ) as blocks:
        for day_no in blocks.groups():
            daily_stats = run_fit(blocks, assign_once(state.centers.places), day_no)
            state = state.absorb(daily_stats.sizes, daily_stats.sums, decay)
            snapshots.publish(day_no, state.to_table())

    if snapshots.last() is None:
        return inline_table(spark, [], f"seen_day date, {STATE_SCHEMA}")
    history = snapshots.read_all()
    return history.select(F.date_from_unix_date("day_no").alias("seen_day"), "*").drop(
        "day_no"
    )


def _check_daily_counts_unchanged(
    readings: DataFrame, snapshots: NumberedTables
) -> None:
    """Raise ``StaleOutputError`` if any day's point count differs from its saved snapshot."""
    negated_counts = snapshots.read_all().select("day_no", -F.col("points"))
    deltas = readings.select("day_no", F.lit(1).alias("surplus")).union(negated_counts)
    changed = (
        deltas.groupBy("day_no")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
    if (
        day := changed.agg(F.date_from_unix_date(F.min("day_no"))).first()[0]
    ) is not None:
        raise StaleOutputError(
            f"the readings of {day} have changed since {snapshots.folder.path} was saved: "
            "run again with a new out_dir"
        )


def _load_and_assign_points(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return assign(points(spark, data_dir), load_centers(spark, model_dir or data_dir))

"""Streaming jobs for cluster assignment, drift monitoring and online k-means updates.

Each job runs according to its trigger config (``pace``) and returns its result table when it stops.
Restarting with the same ``out_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.centers import assign, has_position
from modelyard.operators.execution import cached, ensure_parallelism
from modelyard.operators.fading import DEFAULT_DECAY, STATE_SCHEMA, DecayedCenters
from modelyard.operators.lines import parse_vectors
from modelyard.sources.models import load_centers
from modelyard.sources.storage import Folder, output_folder
from modelyard.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    RunningTotals,
    await_all,
    batch_tables,
    read_appended,
    read_latest_version,
    read_stream,
    start,
    start_complete_query,
)
from modelyard.streaming.stateful import deduplicate_stream

DRIFT_WINDOW = "24 hours"
DRIFT_SLIDE = "6 hours"


def get_feed_totals(out: Folder) -> RunningTotals:
    """Return the cluster size and cost totals per feed written by ``stream_point_assignment``."""
    schema = "source_id long, center_no int, points long, cost double"
    return RunningTotals(out, "totals", ("source_id", "center_no"), schema)


def stream_point_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign incoming point lines to the latest stored clusters and track size and cost per feed.

    Appends to ``assignments`` and ``quarantine``, and updates the totals (see ``get_feed_totals``).
    """
    out = output_folder(spark, out_dir)
    centers = load_centers(spark, model_dir or data_dir)
    totals = get_feed_totals(out)
    is_valid = F.col("status") == "ok"
    coordinates = [
        F.get("features", axis).alias(name) for axis, name in enumerate("xy")
    ]

    def assign_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignments = batch_tables(out, "assignments")
        with cached(
            parse_vectors(ensure_parallelism(batch_df, "line_id"), dimension=2)
        ) as parsed_df:
            points_df = parsed_df.filter(is_valid).select(
                "line_id", "source_id", *coordinates
            )
            assignments.publish(batch_id, assign(points_df, centers))
            invalid_df = parsed_df.filter(~is_valid).drop("features")
            batch_tables(out, "quarantine").publish(batch_id, invalid_df)
        deltas_df = assignments.read(batch_id).select(
            "source_id",
            "center_no",
            F.lit(1).alias("points"),
            F.col("squared_distance").alias("cost"),
        )
        totals.add(deltas_df, batch_id)

    stream_df = read_stream(spark, data_dir, "point_lines", pace)
    await_all(start(stream_df, assign_batch, out / "checkpoints" / "assignments", pace))
    return totals.read()


def stream_cluster_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Track how far readings drift from the stored centres over sliding windows, in ``drift``.

    No watermark is set, so late readings are always counted and duplicates are always dropped.
    """
    out = output_folder(spark, out_dir)
    centers = load_centers(spark, model_dir or data_dir)
    readings_df = read_stream(spark, data_dir, "point_readings", pace).dropna(
        subset="seen_at"
    )
    center_x, center_y = centers.place_of(F.col("center_no"))
    drift_df = (
        assign(_deduplicate_valid_points(readings_df.drop("source_id")), centers)
        .groupBy(F.window("seen_at", DRIFT_WINDOW, DRIFT_SLIDE), "center_no")
        .agg(
            F.count("*").alias("points"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.avg("squared_distance").alias("mean_cost"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "center_no",
            "points",
            "mean_x",
            "mean_y",
            F.hypot(F.col("mean_x") - center_x, F.col("mean_y") - center_y).alias(
                "drift"
            ),
            "mean_cost",
        )
    )
    await_all(start_complete_query(drift_df, out, "drift", pace))
    return read_latest_version(out, "drift", drift_df.schema)


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    *,
    decay: float = DEFAULT_DECAY,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run streaming k-means with exponential decay, starting from the stored centres.

    Publishes ``centers`` after every batch and returns their history. Duplicate readings are
    dropped, and a batch without new readings leaves centres and weights unchanged. ``decay`` is
    applied to the weights once per batch, so ``pace`` affects how fast older readings lose weight.
    """
    out = output_folder(spark, out_dir)
    initial_state = DecayedCenters.start(load_centers(spark, model_dir or data_dir))
    history = batch_tables(out, "centers")

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        state = (
            DecayedCenters.from_table(history.read(batch_id - 1))
            if batch_id > 0
            else initial_state
        )
        history.publish(batch_id, state.absorb_points(batch_df, decay).to_table())

    readings_df = read_stream(spark, data_dir, "point_readings", pace).select(
        "point_id", "x", "y"
    )
    await_all(
        start(
            _deduplicate_valid_points(readings_df),
            update_centers,
            out / "checkpoints" / "centers",
            pace,
        )
    )
    return read_appended(out, "centers", f"batch_no long, {STATE_SCHEMA}")


def _deduplicate_valid_points(readings_df: DataFrame) -> DataFrame:
    return deduplicate_stream(readings_df.filter(has_position()), "point_id")

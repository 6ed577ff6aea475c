"""Streaming jobs that score digit lines and monitor deployed classifiers from the score log.

Each job runs according to its trigger config (``pace``) and returns its result table when it stops.
Restarting with the same ``out_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import utc_day
from modelyard.operators.execution import cached, ensure_parallelism
from modelyard.operators.images import parse_unlabelled_lines
from modelyard.operators.metrics import accuracy
from modelyard.operators.scores import decode_scores
from modelyard.sources.models import load_forest
from modelyard.sources.storage import output_folder
from modelyard.sources.tables import read_table
from modelyard.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    await_all,
    batch_tables,
    read_appended,
    read_latest_version,
    read_stream,
    start,
    start_complete_query,
)
from modelyard.streaming.stateful import deduplicate_stream, to_changelog


def stream_digit_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each incoming raw CSV line exactly once with the latest stored forest.

    Appends results to ``predictions`` and lines that are not valid images to ``quarantine``.
    """
    out = output_folder(spark, out_dir)
    forest = load_forest(spark, model_dir or data_dir)
    is_valid = F.col("status") == "ok"

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            parse_unlabelled_lines(ensure_parallelism(batch_df, "line_id"))
        ) as parsed_df:
            scored_df = forest.score(parsed_df.filter(is_valid))
            predictions_df = scored_df.select(
                "line_id", "predicted_label", "confidence"
            )
            batch_tables(out, "predictions").publish(batch_id, predictions_df)
            invalid_df = parsed_df.filter(~is_valid).drop("features")
            batch_tables(out, "quarantine").publish(batch_id, invalid_df)

    stream_df = read_stream(spark, data_dir, "digit_lines", pace)
    await_all(start(stream_df, score_batch, out / "checkpoints" / "predictions", pace))
    schema = "line_id long, predicted_label string, confidence double"
    return read_appended(out, "predictions", schema)


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each classifier's accuracy per UTC day in ``daily_accuracy``.

    No watermark is set, so late rows are always counted and duplicates are always dropped.
    """
    out = output_folder(spark, out_dir)
    score_log_df = (
        read_stream(spark, data_dir, "score_log", pace)
        .dropna(subset="scored_at")
        .withColumn("score_day", utc_day("scored_at"))
        .drop("probability", "scored_at")
    )
    labels_df = read_table(spark, data_dir, "model_labels")
    scored_df = decode_scores(deduplicate_stream(score_log_df, "score_id"), labels_df)
    accuracy_df = (
        accuracy(scored_df, ["model_id", "score_day"])
        .withColumnRenamed("accuracy_scored", "accuracy")
        .drop("accuracy_input")
    )
    await_all(start_complete_query(accuracy_df, out, "daily_accuracy", pace))
    return read_latest_version(out, "daily_accuracy", accuracy_df.schema)


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain ``confusion_counts`` using the latest score for each model and image."""
    out = output_folder(spark, out_dir)
    score_log_df = read_stream(spark, data_dir, "score_log", pace)
    group_keys = ["model_id", "label", "predicted_label"]
    changelog_df = to_changelog(
        decode_scores(score_log_df, read_table(spark, data_dir, "model_labels")),
        scope=["model_id"],
        key="image_id",
        rank=F.col("score_id"),
        tiebreak="score_id",
        values=[*group_keys, "known_label"],
    )
    counts_df = (
        changelog_df.filter(F.col("known_label") & F.isnotnull("predicted_label"))
        .groupBy(*group_keys)
        .agg(F.sum("sign").alias("images"))
        .filter(F.col("images") > 0)
    )
    await_all(start_complete_query(counts_df, out, "confusion_counts", pace))
    return read_latest_version(out, "confusion_counts", counts_df.schema)

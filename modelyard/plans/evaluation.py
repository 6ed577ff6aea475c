"""Evaluation jobs for deployed classifiers, computed from the deduplicated score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.ensembles import majority_vote, paired_outcomes
from modelyard.operators.images import DIGITS
from modelyard.operators.metrics import (
    accuracy,
    confusion_counts,
    macro_f1_interval,
    precision_recall,
)
from modelyard.operators.probabilities import (
    calibration,
    one_vs_rest_auc,
    probability_losses,
)
from modelyard.operators.scores import (
    decode_scores,
    deduplicate_scores,
    get_latest_scores,
    valid_confidence,
    with_full_probabilities,
)
from modelyard.operators.selection import preview, sql_transform, top_per_group
from modelyard.sources.tables import read_table

FILTER_CORRECT_ROWS = """
SELECT score_id, model_id, image_id, label
FROM __THIS__
WHERE CAST(label AS STRING) = predicted_label
"""


def prediction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each predicted index with its model's dictionary and compare it to the true label."""
    scored = _scored(spark, data_dir)
    return scored.select("score_id", "model_id", "label", "predicted_label", "correct")


def scored_sql_transform(
    spark: SparkSession, data_dir: str, *, statement: str = FILTER_CORRECT_ROWS
) -> DataFrame:
    """Run SQL on the decoded score log (``__THIS__``); by default, select correct predictions."""
    return sql_transform(_scored(spark, data_dir), statement)


def scored_preview(spark: SparkSession, data_dir: str, *, rows: int = 20) -> DataFrame:
    """Return a deterministic preview of the first scored rows, ordered by label."""
    scored = _scored(spark, data_dir).select(
        "score_id", "model_id", "label", "predicted_label"
    )
    return preview(scored, [F.asc_nulls_last("label"), "score_id"], rows)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy on rows with a label in its dictionary and on all rows."""
    return accuracy(_scored(spark, data_dir), ["model_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's rows by actual label and predicted digit."""
    return confusion_counts(_scored(spark, data_dir), DIGITS, ["model_id"])


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and the top misclassification per classifier and digit."""
    return precision_recall(
        _scored(spark, data_dir), _read_model_labels(spark, data_dir), ["model_id"]
    )


def f1_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each classifier's macro F1 to quantify noise."""
    return macro_f1_interval(_scored(spark, data_dir), ["model_id"])


def confident_errors(
    spark: SparkSession, data_dir: str, *, rows: int = 10
) -> DataFrame:
    """Return the most confident errors per classifier and label, which are often mislabelled."""
    misclassified = (
        _scored(spark, data_dir)
        .dropna(subset=["label", "predicted_label", "confidence"])
        .filter(~F.col("correct"))
    )
    top_errors = top_per_group(
        misclassified, ["model_id", "label"], [F.desc("confidence"), "score_id"], rows
    )
    return top_errors.select(
        "model_id",
        "label",
        "place",
        "score_id",
        "image_id",
        "predicted_label",
        "confidence",
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted confidence with accuracy and report results per confidence threshold."""
    return calibration(_scored(spark, data_dir))


def probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, Brier score and top-3 accuracy for each classifier."""
    return probability_losses(_read_probabilities(spark, data_dir))


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per classifier and digit."""
    return one_vs_rest_auc(
        _read_probabilities(spark, data_dir), _read_model_labels(spark, data_dir)
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of classifiers on the images both scored, using McNemar's statistic."""
    return paired_outcomes(_read_latest_scores(spark, data_dir))


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the classifiers' latest predictions for each image by majority vote."""
    return majority_vote(_read_latest_scores(spark, data_dir))


def _read_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_labels")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    # Extract the confidence before deduplicating to avoid shuffling the probability arrays.
    score_log = read_table(spark, data_dir, "score_log").withColumn(
        "confidence", valid_confidence()
    )
    return decode_scores(
        deduplicate_scores(score_log), _read_model_labels(spark, data_dir)
    )


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_scores = get_latest_scores(read_table(spark, data_dir, "score_log"))
    return decode_scores(latest_scores, _read_model_labels(spark, data_dir))


def _read_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = deduplicate_scores(read_table(spark, data_dir, "score_log"))
    return with_full_probabilities(score_log, _read_model_labels(spark, data_dir))

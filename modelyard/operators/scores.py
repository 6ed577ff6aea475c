"""Operators for score logs, where predictions are indices into each model's label dictionary.

A *scored table* has the columns ``label``, ``predicted_label``, ``known_label`` and ``correct``.
It is the output of ``decode_scores`` and ``Classifier.evaluate``, and the input to the metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.execution import join_lookup


def label_text() -> Column:
    """Cast ``label`` to a string to match the label dictionaries."""
    return F.col("label").cast("string")


def mark_correct(predictions: DataFrame, known_labels: Column) -> DataFrame:
    """Add ``known_label`` and ``correct``. Both are false, never null, where a label is missing."""
    return predictions.withColumns(
        {
            "known_label": F.array_contains(known_labels, label_text()).eqNullSafe(
                True
            ),
            "correct": (label_text() == F.col("predicted_label")).eqNullSafe(True),
        }
    )


def valid_confidence() -> Column:
    """Return the logged probability of the predicted class, or null if it is not in [0, 1]."""
    confidence = F.get("probability", _predicted_index())
    return F.when(confidence.between(0, 1), confidence)


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows by ``score_id``, with partial aggregation before the shuffle."""
    return score_log.dropDuplicates(["score_id"])


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest ``label`` and ``prediction`` for each model and image, by ``score_id``."""
    return score_log.groupBy("model_id", "image_id").agg(
        *[F.max_by(name, "score_id").alias(name) for name in ("label", "prediction")]
    )


def decode_scores(score_log: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Convert a batch or streaming score log to a scored table. Unknown indices decode to null."""
    labels_by_index = F.map_from_entries("dictionary")
    decoded_df = _with_dictionary(score_log, model_labels).withColumn(
        "predicted_label", F.try_element_at(labels_by_index, _predicted_index())
    )
    return mark_correct(decoded_df, F.col("dictionary.label_text")).drop("dictionary")


def with_full_probabilities(score_log: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Filter to rows with a known label and a valid probability for every class of their model.

    Adds ``dictionary``: the model's ``label_index`` and ``label_text`` pairs in index order.
    """
    return _with_dictionary(score_log, model_labels).filter(
        F.array_contains("dictionary.label_text", label_text())
        & (F.array_size("probability") == F.array_size("dictionary"))
        & F.forall("probability", lambda prob: prob.between(0, 1))
    )


def _with_dictionary(score_log: DataFrame, model_labels: DataFrame) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct("label_index", "label_text")))
    dictionaries = model_labels.groupBy("model_id").agg(entries.alias("dictionary"))
    return join_lookup(score_log, dictionaries, "model_id", "left", salt_by="image_id")


def _predicted_index() -> Column:
    index = F.col("prediction").try_cast("int")
    return F.when(index == F.col("prediction"), index)

"""Shared classifier training and inference: label indexing, fitting, scoring and decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from modelyard.operators.forest_table import ForestTable
from modelyard.operators.labels import class_labels
from modelyard.operators.matrices import DerivedColumn, replace_features, to_lists
from modelyard.operators.scores import label_text, mark_correct

# Probabilities within this tolerance are treated as equal, so summation order cannot break a tie.
TIE_TOLERANCE = 1e-9

_PREDICTION_TYPE = pa.struct(
    {
        "probability": pa.list_(pa.float64()),
        "prediction": pa.int32(),
        "predicted_label": pa.string(),
        "confidence": pa.float64(),
    }
)


class Model(Protocol):
    """A fitted model that maps features to class probabilities."""

    inputs: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each feature row, ordered by class index."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, examples: DataFrame, num_classes: int) -> Model:
        """Fit on at least one row of ``image_id``, ``label_index`` and complete ``features``."""


def most_probable(probabilities: np.ndarray) -> np.ndarray:
    """Return the most probable class index for each row, breaking ties by lowest index."""
    max_prob = probabilities.max(axis=1, keepdims=True)
    return np.argmax(probabilities >= max_prob - TIE_TOLERANCE, axis=1).astype(np.int32)


@dataclass(frozen=True)
class Classifier:
    """A model and its class labels. Predicts null if the training set was empty."""

    labels: tuple[str, ...]
    model: Model | ForestTable | None

    def prediction(self) -> DerivedColumn:
        """Return a derived struct column holding the prediction.

        Its fields are ``probability``, ``prediction``, ``predicted_label`` and ``confidence``.
        It is computed from features or, for a ``ForestTable``, from the forest's probabilities.
        """
        sql_type = from_arrow_type(_PREDICTION_TYPE).simpleString()
        if isinstance(self.model, ForestTable):
            return DerivedColumn(sql_type, partial(_decode_predictions, self.labels))
        return DerivedColumn(sql_type, partial(_predict, self.model, self.labels))

    def score(self, images: DataFrame) -> DataFrame:
        """Replace complete ``features`` with the ``prediction`` fields. Labels are not required."""
        predictions = _with_predictions(images, {"_scored": self})
        return predictions.select("*", "_scored.*").drop("_scored")

    def evaluate(self, images: DataFrame) -> DataFrame:
        """Score labeled images. Rows with unseen labels are kept and marked incorrect."""
        return mark_correct(self.score(images), self.label_array())

    def label_array(self) -> Column:
        """Return the labels as an array literal, ordered by class index."""
        return F.lit(list(self.labels)).cast("array<string>")

    def label_index(self) -> Column:
        """Return the class index of ``label``, or null for an unseen label."""
        return (
            F.nullifzero(F.array_position(self.label_array(), label_text())) - 1
        ).cast("int")


def index_labels(
    images: DataFrame, required_labels: Sequence[str] = ()
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the labels by descending frequency and the labeled images with ``label_index``.

    Required labels missing from the data come last. If no image is labeled, no labels are returned.
    """
    labels = class_labels(images)
    labels += tuple(
        label for label in required_labels if labels and label not in labels
    )
    label_index = Classifier(labels, None).label_index().alias("label_index")
    return labels, images.dropna(subset="label").select(
        "image_id", label_index, "features"
    )


def train_classifier(
    images: DataFrame, learner: Learner, required_labels: Sequence[str] = ()
) -> Classifier:
    """Fit a learner on the labeled rows of ``image_id``, ``label`` and complete ``features``.

    The model has one class per observed or required label. The input is scanned up to five times,
    so materialize it first if it is expensive to compute.
    """
    labels, examples = index_labels(images, required_labels)
    return Classifier(labels, learner.fit(examples, len(labels)) if labels else None)


def predict_labels(
    images: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Replace ``features`` with one predicted-label column per classifier, named by its key."""
    labels = {name: F.col(name)["predicted_label"] for name in classifiers}
    return _with_predictions(images, classifiers).withColumns(labels)


def _with_predictions(
    images: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Replace ``features`` with one prediction struct per classifier.

    Rows are shuffled to table-backed models; all other models are shipped to the executors.
    """
    pending_cols = {
        name: classifier.prediction() for name, classifier in classifiers.items()
    }
    for name, classifier in classifiers.items():
        if isinstance(classifier.model, ForestTable):
            prediction = pending_cols.pop(name)
            images = classifier.model.derive(
                images, name, prediction, keep_features=bool(pending_cols)
            )
            if not pending_cols:
                return images
    return replace_features(images, pending_cols)


def _predict(
    model: Model | None, labels: tuple[str, ...], features: np.ndarray
) -> pa.Array:
    if model is None:
        return pa.nulls(len(features), _PREDICTION_TYPE)
    if features.shape[1] != model.inputs:
        raise ValueError(
            f"the model takes {model.inputs} features, not {features.shape[1]}"
        )
    return _decode_predictions(labels, model.probabilities(features))


def _decode_predictions(labels: tuple[str, ...], probabilities: np.ndarray) -> pa.Array:
    class_index = most_probable(probabilities)
    label = pa.array(labels).take(class_index)
    confidence = probabilities.max(axis=1)
    return pa.StructArray.from_arrays(
        [to_lists(probabilities), class_index, label, confidence],
        fields=list(_PREDICTION_TYPE),
    )

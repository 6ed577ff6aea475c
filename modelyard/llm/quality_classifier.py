"""Score documents by labelling each line good or bad with a conditional random field (CRF).

Labels are per document, so each training line inherits its document's label. Sampled documents are
concatenated in pairs, one chain per pair, so the CRF learns transitions between good and bad text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import list_sums, sizes_to_offsets, concat_ranges
from modelyard.llm.crf import ChainCrf, fit_crf
from modelyard.llm.line_features import FEATURES, line_features, add_neighbour_features
from modelyard.llm.texts import (
    hash_texts,
    list_array,
    map_texts,
    split_lines,
    struct_array,
    text_or_empty,
    with_fields,
)

MAX_TRAIN_DOCUMENTS = 5000
MAX_TRAIN_LINES = 64


@dataclass(frozen=True)
class QualityClassifier:
    """A CRF over standardised line features, with the fraction of good training documents."""

    field: ChainCrf
    means: np.ndarray
    spreads: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``score_quality`` output fields for a batch of texts."""
        lines = split_lines(texts)
        scaled = (line_features(lines) - self.means) / self.spreads
        probs = self.field.marginals(
            add_neighbour_features(scaled, lines.offsets), lines.offsets
        )
        lengths = pc.utf8_length(lines.texts).to_numpy()
        totals = list_sums(lengths, lines.offsets)
        scores = np.full(len(texts), self.prior)
        np.divide(
            list_sums(probs * lengths, lines.offsets),
            totals,
            out=scores,
            where=totals > 0,
        )
        return struct_array(
            score=scores,
            predicted=(scores >= 0.5).astype(np.int32),
            line_scores=list_array(
                lines.offsets, struct_array(line_no=lines.numbers, good=probs)
            ),
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_train_documents: int = MAX_TRAIN_DOCUMENTS,
    max_train_lines: int = MAX_TRAIN_LINES,
) -> QualityClassifier:
    """Fit the CRF on at most ``max_train_documents`` labelled documents, sampled by key hash.

    Each document contributes at most ``max_train_lines`` consecutive lines. Labels other than 0
    and 1, null keys and labels without a document are ignored. Duplicate keys use their minimum
    label and minimum text. With no training rows, the classifier scores every text 0.5.
    """
    targets = (
        labels.select(key, label).toDF("id", "label").filter(F.col("label").isin(0, 1))
    )
    texts = documents.select(key, text_or_empty(text)).toDF("id", "text")
    targets = targets.groupBy("id").agg(F.min("label").cast("int").alias("label"))
    sampled_targets = targets.join(texts, "id", "semi").withColumn(
        "draw", F.xxhash64("id")
    )
    sampled_targets = sampled_targets.orderBy("draw", "id").limit(max_train_documents)
    examples = texts.join(F.broadcast(sampled_targets), "id")
    examples = examples.groupBy(sampled_targets.columns).agg(
        F.min("text").alias("text")
    )
    feature_col = map_texts(
        partial(_sample_line_features, max_lines=max_train_lines),
        "array<double>",
        "text",
    )
    sample = (
        examples.select("draw", "label", feature_col.alias("lines"))
        .toArrow()
        .sort_by("draw")
    )

    lines = sample["lines"].combine_chunks()
    doc_labels = sample["label"].to_numpy()
    features = lines.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_counts = lines.value_lengths().to_numpy() // len(FEATURES)
    means = features.sum(axis=0) / max(len(features), 1)
    # Floor the standard deviation so a near-constant feature cannot dominate on unseen data.
    stds = np.sqrt(((features - means) ** 2).sum(axis=0) / max(len(features), 1)).clip(
        0.05
    )
    chain_offsets = np.append(sizes_to_offsets(line_counts)[:-1:2], len(features))
    scaled = add_neighbour_features((features - means) / stds, chain_offsets)
    crf = fit_crf(scaled, chain_offsets, np.repeat(doc_labels, line_counts))
    return QualityClassifier(
        crf, means, stds, (doc_labels.sum() + 1) / (len(doc_labels) + 2)
    )


def score_quality(
    documents: DataFrame, classifier: QualityClassifier, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score``, ``predicted`` and ``line_scores`` columns.

    ``line_scores`` holds the marginal probability of the good label for each line containing a
    word. ``score`` is their length-weighted mean, and ``predicted`` is 1 if it is at least 0.5.
    Null texts and texts with no words get the classifier's prior. Keeps all rows, with no shuffle.
    """
    schema = "score double, predicted int, line_scores array<struct<line_no: int, good: double>>"
    return with_fields(documents, map_texts(classifier.score, schema, text))


def _sample_line_features(texts: pa.Array, max_lines: int) -> pa.ListArray:
    """Return flattened features of consecutive lines per text, starting at a hash-based offset."""
    lines = split_lines(texts)
    line_counts = np.minimum(np.diff(lines.offsets), max_lines)
    starts = hash_texts(texts).view(np.int64) % (
        np.diff(lines.offsets) - line_counts + 1
    )
    features = line_features(lines)[
        concat_ranges(lines.offsets[:-1] + starts, line_counts)
    ]
    return list_array(sizes_to_offsets(line_counts * len(FEATURES)), features.ravel())

"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled texts. At inference it classifies every byte
of every text, in consecutive windows. Probabilities are mean-pooled over all positions, so for a
mixed-language text they indicate the proportion of each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from modelyard.llm.gru import PADDING, ByteGru, train
from modelyard.llm.texts import (
    list_array,
    map_texts,
    struct_array,
    utf8_bytes,
    with_fields,
)
from modelyard.operators.execution import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MAX_TRAIN_DOCUMENTS = 8000
EXCERPT_CHARACTERS = 600
HIDDEN_SIZE = 8
TRAIN_STEPS = 400
WINDOW_BYTES = 128
MIN_SCORE = 0.4

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 2048
_TRAIN_WINDOWS = 128
_TRAIN_WINDOW_BYTES = 48
_TOP_RATE = 0.05


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier: the sorted language labels and the trained network."""

    languages: tuple[str, ...]
    network: ByteGru

    def label_positions(self, text: str) -> np.ndarray:
        """Return per-byte language probabilities for one text, to locate language switches."""
        content, offsets = utf8_bytes(pa.array([text]))
        batches = [probs.transpose(2, 1, 0) for probs in self._read(content, offsets)]
        window_probs = np.concatenate(batches or [np.empty(0)])
        return window_probs.reshape(-1, len(self.languages))[: len(content)]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output fields of ``identify_languages`` for a batch of texts."""
        content, offsets = utf8_bytes(texts)
        sizes = np.diff(offsets)
        pooled = np.zeros((len(self.languages), len(texts)))
        if len(content) and self.languages:
            window_sums = np.hstack(
                [probs.sum(axis=1) for probs in self._read(content, offsets)]
            )
            window_offsets = sizes_to_offsets(-(-sizes // WINDOW_BYTES))
            pooled[:] = [list_sums(sums, window_offsets) for sums in window_sums]
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        pooled = np.minimum(pooled / np.maximum(sizes, 1), 1) * has_letter
        scores = np.vstack([np.zeros(len(texts)), pooled])
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=0)
            ),
            score=scores.max(axis=0),
            probabilities=list_array(
                np.arange(len(texts) + 1) * len(pooled), pooled.T.ravel()
            ),
        )

    def _read(self, content: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bounded batches of (language, position, window) probabilities, 0 for padding."""
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = parent_indices(counts)
        starts = offsets[text_idx] + concat_ranges(0, counts) * WINDOW_BYTES
        ends = offsets[text_idx + 1]
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_byte_windows(
                content, starts[batch], ends[batch], WINDOW_BYTES
            )
            yield self.network.probabilities(windows) * (windows != PADDING)


def fit_language_identifier(
    documents: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_train_documents: int = MAX_TRAIN_DOCUMENTS,
    hidden: int = HIDDEN_SIZE,
    steps: int = TRAIN_STEPS,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train the network on one excerpt each from at most ``max_train_documents`` labelled texts.

    Sampling is stratified, with roughly equal counts per language. A text's hash determines whether
    it is sampled and where its excerpt of ``EXCERPT_CHARACTERS`` starts. Duplicates count once. Rows
    without a label or a letter are ignored; if none remain, every prediction is ``UNDETERMINED``.
    """
    sample = _sample_excerpts(documents, text, label, max_train_documents, seed)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(hidden, len(languages), rng)
    if len(languages) > 1:
        batches = _training_batches(sample["excerpt"].combine_chunks(), labels, rng)
        network = train(
            network, batches, np.linspace(_TOP_RATE, 0, steps, endpoint=False)
        )
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and per-language ``probabilities``.

    Replaces existing columns with those names. Requires no shuffle and keeps all rows. A text that
    is null or has no letters is ``UNDETERMINED`` with score 0. Ties resolve to the first language.
    """
    return with_fields(documents, _predict_language(identifier, text))


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. If ``languages`` is None and the identifier was trained on no
    languages, only texts without letters are dropped.
    """
    if languages is None and not identifier.languages:
        return documents.filter(F.col(text).rlike(_LETTER))
    prediction = _predict_language(identifier, text)
    allowed = list(identifier.languages if languages is None else languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(identifier: LanguageIdentifier, text: str) -> Column:
    schema = "lang_pred string, score double, probabilities array<double>"
    return map_texts(identifier.identify, schema, text)


def _sample_excerpts(
    documents: DataFrame, text: str, label: str, max_rows: int, seed: int
) -> pa.Table:
    df = (
        documents.select(F.col(text), F.col(label).cast("string"))
        .toDF("text", "label")
        .dropna()
    )
    df = df.withColumn("draw", F.xxhash64("text", F.lit(seed)))
    counts_df = df.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts"))
    counts = collect_bounded(counts_df, MAX_LANGUAGES, "languages").to_pylist()
    fractions = [
        (row["label"], max_rows / len(counts) / max(row["texts"], 1)) for row in counts
    ]
    fraction_map = F.create_map(
        *(F.lit(value) for pair in fractions or [("", 0.0)] for value in pair)
    )
    priority = (F.col("draw") / 2.0**64 + 0.5) / fraction_map[F.col("label")]
    n_starts = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0)) + 1
    excerpt = F.substring(
        "text", F.pmod("draw", n_starts).cast("int") + 1, EXCERPT_CHARACTERS
    )
    sampled_df = df.filter(priority <= 1).select(priority, "label", excerpt)
    sampled_df = sampled_df.toDF("priority", "label", "excerpt").distinct()
    valid_df = sampled_df.filter(F.col("excerpt").rlike(_LETTER))
    return valid_df.orderBy(sampled_df.columns).limit(max_rows).toArrow()


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, truncating some so the network learns very short texts."""
    content, offsets = utf8_bytes(excerpts)
    while True:
        rows = rng.integers(len(labels), size=_TRAIN_WINDOWS)
        sizes = np.minimum(
            rng.integers(2, 4 * _TRAIN_WINDOW_BYTES, len(rows)), _TRAIN_WINDOW_BYTES
        )
        starts = offsets[rows] + rng.integers(
            np.maximum(np.diff(offsets)[rows] - sizes, 0) + 1
        )
        ends = np.minimum(starts + sizes, offsets[rows + 1])
        yield _extract_byte_windows(content, starts, ends, _TRAIN_WINDOW_BYTES), labels[
            rows
        ]


def _extract_byte_windows(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one column of ``size`` bytes per start offset, padded from its end offset onward."""
    positions = starts + np.arange(size)[:, None]
    return np.where(
        positions < ends, content.take(positions, mode="clip"), np.intp(PADDING)
    )

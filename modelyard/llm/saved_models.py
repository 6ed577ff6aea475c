"""Save and load fitted models as folders of Parquet tables, for reuse across corpora and sessions.

Saves are atomic. Saving to an existing path raises an error.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.llm.crf import ChainCrf
from modelyard.llm.gru import ByteGru
from modelyard.llm.language_id import LanguageIdentifier
from modelyard.llm.language_model import LanguageModel, ModelLayout
from modelyard.llm.quality_classifier import QualityClassifier
from modelyard.llm.staging import write_table
from modelyard.llm.vocabulary import Vocabulary
from modelyard.sources.storage import Folder


def save_language_identifier(
    spark: SparkSession, model: LanguageIdentifier, path: str
) -> None:
    """Save the identifier as ``settings`` and ``weights`` tables."""
    settings = pa.table(
        {"languages": pa.array([model.languages], pa.list_(pa.string()))}
    )
    _save_tables(
        Folder(spark, path),
        settings=settings,
        weights=_weights_to_table(model.network._asdict()),
    )


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load an identifier saved by ``save_language_identifier``."""
    folder = Folder(spark, path)
    languages = tuple(folder.read("settings").first().languages)
    return LanguageIdentifier(languages, ByteGru(**_read_weights(folder)))


def save_quality_classifier(
    spark: SparkSession, model: QualityClassifier, path: str
) -> None:
    """Save the classifier as a ``weights`` table."""
    scaling = {
        "means": model.means,
        "spreads": model.spreads,
        "prior": np.array(model.prior),
    }
    _save_tables(
        Folder(spark, path), weights=_weights_to_table(model.field._asdict() | scaling)
    )


def load_quality_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    """Load a classifier saved by ``save_quality_classifier``."""
    params = _read_weights(Folder(spark, path))
    crf = ChainCrf(params["weights"], params["transitions"])
    return QualityClassifier(
        crf, params["means"], params["spreads"], float(params["prior"])
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model as ``settings``, ``common_contexts``, ``vocabulary`` and ``tries`` tables."""
    layout = model.layout
    vocabulary = model.vocabulary
    settings = {
        "order": layout.order,
        "discount": layout.discount,
        "shards": layout.shards,
        "buckets": vocabulary.buckets,
        "n_tokens": vocabulary.n_tokens,
        "n_words": vocabulary.n_words,
    }
    _save_tables(
        Folder(spark, path),
        settings=pa.Table.from_pylist([settings]),
        common_contexts=pa.table(layout.common),
        vocabulary=vocabulary.table,
        tries=model.tries,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``. Its vocabulary and tries are read lazily."""
    folder = Folder(spark, path)
    config = folder.read("settings").first()
    contexts = folder.read("common_contexts").toArrow()
    common_contexts = {
        name: contexts[name].to_numpy() for name in contexts.column_names
    }
    return LanguageModel(
        Vocabulary(
            folder.read("vocabulary"), config.buckets, config.n_tokens, config.n_words
        ),
        ModelLayout(config.order, config.discount, config.shards, common_contexts),
        folder.read("tries"),
    )


def _save_tables(folder: Folder, **tables: DataFrame | pa.Table) -> None:
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists; save the model to a new folder")
    with folder.staged() as staging_folder:
        for name, table in tables.items():
            if isinstance(table, DataFrame):
                write_table(table, staging_folder / name)
            else:
                staging_folder.publish(name, table)


def _weights_to_table(weights: Mapping[str, np.ndarray]) -> pa.Table:
    return pa.table(
        {
            "name": list(weights),
            "dtype": [array.dtype.name for array in weights.values()],
            "shape": [array.shape for array in weights.values()],
            "values": [array.ravel().astype(np.float64) for array in weights.values()],
        }
    )


def _read_weights(folder: Folder) -> dict[str, np.ndarray]:
    rows = folder.read("weights").collect()
    return {
        name: np.array(values, dtype).reshape(shape)
        for name, dtype, shape, values in rows
    }

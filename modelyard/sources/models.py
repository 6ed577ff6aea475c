"""Load and save models as Parquet tables, where a higher ``model_id`` means a newer model.

``model_labels`` holds the classifiers' label mappings, ``model_trees`` one row per tree node,
``model_units`` one row per network unit and ``model_centers`` one row per cluster centre. Saving
and loading use the same format, so any inference job can use a newly trained model.
Models are sent to the executors in full, so each is checked against a size limit on read.
The exception is ``load_classifier``, which keeps a forest saved by branch as a DataFrame.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import TooLargeError, check_model
from modelyard.operators.centers import MAX_CENTERS, Centers
from modelyard.operators.classifier import Classifier
from modelyard.operators.execution import collect_bounded
from modelyard.operators.forest import MAX_CLASS_COUNTS, NODE_COLUMNS, Forest
from modelyard.operators.forest_table import ForestTable
from modelyard.operators.images import BINARIZE_THRESHOLD, NUM_PIXELS
from modelyard.operators.labels import MAX_CLASSES
from modelyard.operators.network import MAX_PARAMETERS, Network
from modelyard.sources.storage import Folder
from modelyard.sources.tables import read_table, small_table


def load_forests(spark: SparkSession, model_dir: str) -> dict[int, Classifier]:
    """Load all stored trees and forests, keyed by ``model_id``."""
    return _build_forests(spark, model_dir, read_table(spark, model_dir, "model_trees"))


def load_forest(spark: SparkSession, model_dir: str) -> Classifier:
    """Load the latest stored tree or forest."""
    (forest,) = _build_forests(
        spark, model_dir, _read_latest_model(spark, model_dir, "model_trees")
    ).values()
    return forest


def load_network(spark: SparkSession, model_dir: str) -> Classifier:
    """Load the latest stored network. Input settings default to binarized pixels if not stored."""
    units = _collect_model_rows(
        _read_latest_model(spark, model_dir, "model_units"), "weights", MAX_PARAMETERS
    )
    network = Network.from_units(
        units,
        _get_setting(units, "inputs", NUM_PIXELS),
        _get_setting(units, "input_threshold", BINARIZE_THRESHOLD),
    )
    labels = _load_labels(spark, model_dir, units["model_id"][0].as_py())
    check_model(
        len(labels) == network.sizes[-1], "the network's outputs do not fit its labels"
    )
    return Classifier(labels, network)


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier:
    """Load a classifier written by ``save_classifier``, detecting its model type."""
    folder = Folder(spark, str(model_dir))
    if (folder / "model_trees.parquet").exists():
        if "branch_no" not in read_table(spark, model_dir, "model_trees").columns:
            return load_forest(spark, model_dir)
        nodes_df = _read_latest_model(spark, model_dir, "model_trees")
        model_id, num_inputs = nodes_df.select("model_id", "inputs").first()
        forest = ForestTable(num_inputs, nodes_df.select(*NODE_COLUMNS, "branch_no"))
        return Classifier(_load_labels(spark, model_dir, model_id), forest)
    if (folder / "model_units.parquet").exists():
        return load_network(spark, model_dir)
    check_model(
        read_table(spark, model_dir, "model_labels").isEmpty(), "labels without a model"
    )
    return Classifier((), None)


def save_classifier(classifier: Classifier, folder: Folder, model_id: int = 1) -> None:
    """Write a classifier and its label mapping to a new folder. Do nothing if the folder exists."""
    if folder.exists():
        return
    model = classifier.model
    labels = small_table(
        enumerate(classifier.labels), "label_index int, label_text string"
    )
    with folder.staged() as staging:
        _write_model_table(staging, "model_labels", labels, model_id=model_id)
        if isinstance(model, Forest):
            _write_model_table(
                staging,
                "model_trees",
                model.to_nodes(),
                model_id=model_id,
                inputs=model.inputs,
            )
        elif isinstance(model, ForestTable):
            settings = {"model_id": model_id, "inputs": model.inputs}
            constants = {
                name: F.lit(value).cast("long") for name, value in settings.items()
            }
            staging.publish("model_trees.parquet", model.nodes.withColumns(constants))
        elif isinstance(model, Network):
            threshold = pa.scalar(model.threshold, pa.float64())
            settings = {"inputs": model.inputs, "input_threshold": threshold}
            _write_model_table(
                staging, "model_units", model.to_units(), model_id=model_id, **settings
            )


def load_clusterings(spark: SparkSession, model_dir: str) -> dict[int, Centers]:
    """Load all stored clustering models, keyed by ``model_id``."""
    return _build_clusterings(read_table(spark, model_dir, "model_centers"))


def load_centers(spark: SparkSession, model_dir: str) -> Centers:
    """Load the centres of the latest stored clustering model."""
    (centers,) = _build_clusterings(
        _read_latest_model(spark, model_dir, "model_centers")
    ).values()
    return centers


def save_centers(centers: Centers, folder: Folder, model_id: int = 1) -> None:
    """Write cluster centres to a folder."""
    _write_model_table(folder, "model_centers", centers.to_table(), model_id=model_id)


def get_latest_model_id(models_df: DataFrame) -> int:
    """Return the highest ``model_id`` in a model table, which must not be empty."""
    model_id = models_df.agg(F.max("model_id")).first()[0]
    check_model(model_id is not None, "no model is stored")
    return model_id


def _write_model_table(
    folder: Folder, name: str, rows: pa.Table, **constants: int | pa.Scalar
) -> None:
    for column, value in constants.items():
        rows = rows.append_column(column, pa.repeat(value, rows.num_rows))
    folder.publish(f"{name}.parquet", rows)


def _read_latest_model(spark: SparkSession, model_dir: str, name: str) -> DataFrame:
    models_df = read_table(spark, model_dir, name)
    return models_df.filter(F.col("model_id") == get_latest_model_id(models_df))


def _collect_model_rows(
    rows: DataFrame, array_column: str, max_values: int
) -> pa.Table:
    num_values = rows.agg(
        F.sum(F.greatest(F.array_size(array_column), F.lit(1)))
    ).first()[0]
    if (num_values or 0) > max_values:
        raise TooLargeError(f"more than {max_values:,} values in {array_column}")
    return rows.toArrow()


def _split_by_model(rows: pa.Table) -> dict[int, pa.Table]:
    model_ids = sorted(pc.unique(rows["model_id"]).to_pylist())
    return {
        model_id: rows.filter(pc.field("model_id") == model_id)
        for model_id in model_ids
    }


def _get_setting(rows: pa.Table, name: str, default: float) -> float | None:
    return rows[name][0].as_py() if name in rows.column_names else default


def _load_labels(spark: SparkSession, model_dir: str, model_id: int) -> tuple[str, ...]:
    labels_df = read_table(spark, model_dir, "model_labels").filter(
        F.col("model_id") == model_id
    )
    labels_table = collect_bounded(labels_df, MAX_CLASSES, "labels").sort_by(
        "label_index"
    )
    indexes = labels_table["label_index"].to_pylist()
    check_model(
        indexes == list(range(len(indexes))), "the label indexes do not count from 0"
    )
    return tuple(labels_table["label_text"].to_pylist())


def _build_forests(
    spark: SparkSession, model_dir: str, nodes_df: DataFrame
) -> dict[int, Classifier]:
    classifiers = {}
    for model_id, rows in _split_by_model(
        _collect_model_rows(nodes_df, "class_counts", MAX_CLASS_COUNTS)
    ).items():
        labels = _load_labels(spark, model_dir, model_id)
        forest = Forest.from_nodes(
            rows, _get_setting(rows, "inputs", NUM_PIXELS), len(labels)
        )
        classifiers[model_id] = Classifier(labels, forest)
    return classifiers


def _build_clusterings(centers_df: DataFrame) -> dict[int, Centers]:
    centers_table = collect_bounded(centers_df, MAX_CENTERS, "cluster centres")
    return {
        model_id: Centers.from_table(rows)
        for model_id, rows in _split_by_model(centers_table).items()
    }

"""Jobs that score test images with stored trees, forests and networks, and analyze the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import percent
from modelyard.operators.forest_reports import (
    accuracy_by_forest_size,
    describe_nodes,
    leaf_keys_column,
    node_coverage,
    rule_text,
)
from modelyard.operators.matrices import DerivedColumn, replace_features
from modelyard.operators.metrics import accuracy
from modelyard.plans.inputs import read_complete_images, read_labelled_images
from modelyard.sources.models import load_forest, load_forests, load_network
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import inline_table, read_table

_FOREST_SCORE_SCHEMA = (
    "model_id long, image_id long, predicted_label string, confidence double"
)
_RULE_SCHEMA = (
    "model_id long, tree_no int, node_no int, depth int, is_leaf boolean, rule_text string, "
    "predicted_label string, images long, correct long"
)


def forest_scoring(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the test images, labelled or not, with every stored tree and forest in one pass."""
    forests = load_forests(spark, model_dir or data_dir)
    if not forests:
        return inline_table(spark, [], _FOREST_SCORE_SCHEMA)
    predictions = {
        model_id: forest.prediction() for model_id, forest in forests.items()
    }
    test = read_complete_images(spark, data_dir, "digit_test").select(
        "image_id", "features"
    )
    return _explode_by_model(test, predictions, "scored").select(
        "model_id", "image_id", "scored.predicted_label", "scored.confidence"
    )


def network_scoring(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the test images, labelled or not, with the latest stored network."""
    network = load_network(spark, model_dir or data_dir)
    scored = network.score(read_complete_images(spark, data_dir, "digit_test"))
    return scored.select("image_id", "predicted_label", "confidence")


def tree_rules(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each stored node's decision rule, test image count and correct prediction count."""
    forests = load_forests(spark, model_dir or data_dir)
    if not forests:
        return inline_table(spark, [], _RULE_SCHEMA)
    all_nodes = read_table(spark, model_dir or data_dir, "model_trees")

    def describe_model_nodes(model_id: int) -> DataFrame:
        nodes = all_nodes.filter(F.col("model_id") == model_id)
        node_details = describe_nodes(nodes, forests[model_id].labels)
        return node_details.withColumn("model_id", F.lit(model_id).cast("long"))

    node_details = checkpoint(
        reduce(DataFrame.unionByName, map(describe_model_nodes, forests))
    )
    leaf_keys = {
        model_id: leaf_keys_column(forest.model) for model_id, forest in forests.items()
    }
    test = read_complete_images(spark, data_dir, "digit_test").select(
        "label", "features"
    )
    leaf_assignments = _explode_by_model(test, leaf_keys, "leaves")
    return node_coverage(node_details, leaf_assignments).select(
        "model_id",
        "tree_no",
        "node_no",
        F.array_size("route").alias("depth"),
        "is_leaf",
        rule_text().alias("rule_text"),
        "predicted_label",
        "images",
        "correct",
    )


def forest_size_curve(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the latest forest's accuracy by number of trees, to help choose the forest size."""
    test = read_complete_images(spark, data_dir, "digit_test")
    return accuracy_by_forest_size(load_forest(spark, model_dir or data_dir), test)


def writer_accuracy(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the latest forest's test accuracy per writer, alongside its overall accuracy."""
    forest = load_forest(spark, model_dir or data_dir)
    scored = forest.evaluate(read_labelled_images(spark, data_dir, "digit_test"))
    writer_metrics = checkpoint(accuracy(scored, ["writer_id"]))
    overall_accuracy = writer_metrics.agg(percent(F.sum("correct"), F.sum("test_rows")))
    return writer_metrics.select(
        "writer_id",
        F.col("test_rows").alias("images"),
        "correct",
        F.col("accuracy_input").alias("accuracy"),
        overall_accuracy.scalar().alias("overall_accuracy"),
    )


def _explode_by_model(
    images: DataFrame, values: dict[int, DerivedColumn], name: str
) -> DataFrame:
    """Return one row per image and ``model_id``, with that model's value in column ``name``."""
    columns = {f"value_{i}": value for i, value in enumerate(values.values())}
    by_model = F.map_from_arrays(
        F.lit(list(values)).cast("array<long>"), F.array(*columns)
    )
    derived = replace_features(images, columns)
    return derived.select("*", F.explode(by_model).alias("model_id", name)).drop(
        *columns
    )

"""Forest reports: decision rules, feature importance and accuracy by number of trees."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.gini import impurity, weighted_purity, total
from modelyard.functions.numeric import percent
from modelyard.operators.classifier import Classifier, most_probable
from modelyard.operators.forest import LEAF, NODE_COLUMNS, Forest
from modelyard.operators.matrices import DerivedColumn, replace_features, to_lists
from modelyard.operators.scores import label_text

ROUTES_AT_ONCE = 20_000

_ROUTED_NODE = (
    "tree_no int, node_no int, pixel int, threshold double, left_no int, right_no int, "
    "class_counts array<long>, node_key long, "
    "route array<struct<node_key: long, pixel: int, threshold: double, turns_left: boolean>>"
)


def describe_nodes(nodes: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add training statistics and ``route``, the decision path from the root, to each node.

    Each step of the path holds an ancestor's ``node_key``, ``pixel`` and ``threshold``, plus a
    ``turns_left`` flag for the direction taken. Each tree is processed independently.
    """

    def add_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_nodes = pa.Table.from_batches(batches)
        num_features = tree_nodes["pixel"].to_numpy().max() + 1
        yield from _with_routes(
            Forest.from_nodes(tree_nodes, num_features, len(labels))
        )

    routes_df = (
        nodes.select(*NODE_COLUMNS)
        .groupBy("tree_no")
        .applyInArrow(add_routes, _ROUTED_NODE)
    )
    majority_count = F.array_max("class_counts")
    majority_class = (F.array_position("class_counts", majority_count) - 1).cast("int")
    return routes_df.withColumns(
        {
            "is_leaf": F.col("left_no") == LEAF,
            "predicted_label": F.get(F.lit(list(labels)), majority_class),
            "train_images": total("class_counts"),
            "train_correct": majority_count,
            "impurity": impurity("class_counts"),
        }
    )


def node_path() -> Column:
    """Format a node's ``route`` as a string of 'L' and 'R' characters."""
    directions = F.transform(
        "route", lambda step: F.when(step["turns_left"], "L").otherwise("R")
    )
    return F.array_join(directions, "")


def rule_text() -> Column:
    """Format a node's ``route`` as a decision rule, such as 'p402 <= 16.0 and p35 > 0.5'."""

    def format_condition(step: Column) -> Column:
        comparison = F.when(step["turns_left"], "<=").otherwise(">")
        threshold = F.round(step["threshold"], 1)
        return F.format_string("p%d %s %.1f", step["pixel"], comparison, threshold)

    return F.array_join(F.transform("route", format_condition), " and ")


def leaf_keys_column(forest: Forest) -> DerivedColumn:
    """Build a column with the ``node_key`` of the leaf that ``features`` reach in each tree."""
    keys = forest.node_keys
    return DerivedColumn(
        "array<long>", lambda features: to_lists(keys[forest.leaves(features)])
    )


def node_coverage(nodes: DataFrame, leaf_assignments_df: DataFrame) -> DataFrame:
    """Add the number of ``images`` reaching each node and the number it classifies correctly.

    ``nodes`` comes from ``describe_nodes``. ``leaf_assignments_df`` has ``model_id``, ``label``
    and the ``leaves`` reached. Counts are aggregated at the leaves first, so only that small
    result is rolled up to the ancestor nodes.
    """
    join_keys = ["model_id", "node_key"]
    leaf_counts_df = (
        leaf_assignments_df.select(
            "model_id", "label", F.explode("leaves").alias("node_key")
        )
        .groupBy(*join_keys, "label")
        .count()
    )
    path_counts_df = leaf_counts_df.join(
        nodes.select(*join_keys, "route"), join_keys
    ).withColumn(
        "node_key", F.explode(F.array_append("route.node_key", F.col("node_key")))
    )
    correct_count = F.when(label_text() == F.col("predicted_label"), F.col("count"))
    coverage_df = (
        path_counts_df.join(nodes.select(*join_keys, "predicted_label"), join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("images"), F.sum(correct_count).alias("correct"))
    )
    return nodes.join(coverage_df, join_keys, "left").fillna(0, ["images", "correct"])


def accuracy_by_forest_size(classifier: Classifier, images_df: DataFrame) -> DataFrame:
    """Compute the accuracy of the first n trees for every n, traversing each tree only once."""
    forest = classifier.model

    def predict_by_forest_size(features: np.ndarray) -> pa.Array:
        cumulative_sums = accumulate(forest.tree_probabilities(features))
        predictions_by_size = [
            most_probable(sums / size) for size, sums in enumerate(cumulative_sums, 1)
        ]
        return to_lists(np.column_stack(predictions_by_size))

    predictions = DerivedColumn("array<int>", predict_by_forest_size)
    is_correct = F.get(classifier.label_array(), "prediction") == label_text()
    counts_df = (
        replace_features(
            images_df.select("label", "features"), {"predictions": predictions}
        )
        .select("label", F.posexplode("predictions").alias("place", "prediction"))
        .groupBy((F.col("place") + 1).alias("trees"))
        .agg(F.count("*").alias("test_rows"), F.count_if(is_correct).alias("correct"))
    )
    sizes_df = images_df.sparkSession.range(1, len(forest.roots) + 1, numPartitions=1)
    return (
        sizes_df.select(F.col("id").cast("int").alias("trees"))
        .join(counts_df, "trees", "left")
        .fillna(0)
        .withColumn("accuracy", percent(F.col("correct"), F.col("test_rows")))
    )


def pixel_importance(nodes: DataFrame) -> DataFrame:
    """Compute each split pixel's normalized Gini importance, averaged over trees with a split."""
    nodes = nodes.withColumn("purity", weighted_purity("class_counts"))

    def select_child_purity(side: str) -> DataFrame:
        return nodes.select(
            "tree_no", F.col("node_no").alias(f"{side}_no"), F.col("purity").alias(side)
        )

    impurity_decrease = F.greatest(
        F.col("left") + F.col("right") - F.col("purity"), F.lit(0.0)
    )
    gains_df = (
        nodes.join(select_child_purity("left"), ["tree_no", "left_no"])
        .join(select_child_purity("right"), ["tree_no", "right_no"])
        .groupBy("tree_no", "pixel")
        .agg(F.sum(impurity_decrease).alias("credit"))
    )
    normalized_gain = F.try_divide(
        "credit", F.sum("credit").over(Window.partitionBy("tree_no"))
    )
    num_split_trees = nodes.filter(
        (F.col("node_no") == 0) & (F.col("left_no") != LEAF)
    ).count()
    return (
        gains_df.withColumn("share", normalized_gain)
        .groupBy("pixel")
        .agg((F.sum("share") / num_split_trees).alias("importance"))
    )


def _with_routes(tree: Forest) -> Iterator[pa.RecordBatch]:
    """Yield batches of a tree's nodes with their decision paths, which are built bottom-up."""
    table = tree.to_nodes()
    keys = tree.node_keys
    node_indices = np.arange(len(tree.left))
    depth = np.zeros_like(node_indices)
    parent = np.zeros_like(node_indices)
    for level_no, level in enumerate(tree.levels()):
        depth[level] = level_no
    split_nodes = node_indices[tree.left != LEAF]
    parent[tree.left[split_nodes]] = parent[tree.right[split_nodes]] = split_nodes

    for start in range(0, len(node_indices), ROUTES_AT_ONCE):
        batch_nodes = node_indices[start : start + ROUTES_AT_ONCE]
        offsets = np.concatenate([[0], np.cumsum(depth[batch_nodes])])
        path_nodes = np.empty(offsets[-1], dtype=np.int32)
        targets = current = batch_nodes[depth[batch_nodes] > 0]
        while len(targets):
            path_nodes[offsets[targets - start] + depth[current] - 1] = current
            has_more_steps = depth[current] > 1
            targets = targets[has_more_steps]
            current = parent[current[has_more_steps]]
        ancestors = parent[path_nodes]
        steps = pa.StructArray.from_arrays(
            [
                keys[ancestors],
                tree.pixel[ancestors],
                tree.threshold[ancestors],
                tree.left[ancestors] == path_nodes,
            ],
            ["node_key", "pixel", "threshold", "turns_left"],
        )
        routes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)
        batch_table = table.take(batch_nodes).append_column(
            "node_key", pa.array(keys[batch_nodes])
        )
        yield from batch_table.append_column("route", routes).to_batches()

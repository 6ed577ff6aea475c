"""Jobs that train, inspect and tune decision trees and forests on the digit tables.

A job's ``learner`` holds the tree hyperparameters, including size limits.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.gini import total
from modelyard.functions.numeric import percent
from modelyard.functions.sampling import assign_fold, in_sample
from modelyard.operators.classifier import (
    Classifier,
    index_labels,
    predict_labels,
    train_classifier,
)
from modelyard.operators.exact_tree import grow_exact_tree
from modelyard.operators.execution import cached, run_concurrently, ensure_parallelism
from modelyard.operators.forest_reports import (
    describe_nodes,
    node_path,
    pixel_importance,
)
from modelyard.operators.images import (
    BINARIZE_THRESHOLD,
    NUM_PIXELS,
    IMAGE_SIZE,
    parse_unlabelled_lines,
)
from modelyard.operators.scores import label_text
from modelyard.operators.tree_learner import TreeLearner
from modelyard.plans.digit_classification import FOREST, TREE
from modelyard.plans.inputs import (
    read_complete_images,
    read_labelled_images,
    packed_labelled_images,
)
from modelyard.sources.models import load_classifier, save_classifier
from modelyard.sources.storage import output_folder
from modelyard.sources.tables import inline_table, read_table

_EXPORTED_NODE_SCHEMA = (
    "node_path string, pixel int, threshold double, images long, predicted_label int, "
    "correct long, impurity double, train_rows long"
)


def binarized_gini_tree(
    spark: SparkSession, data_dir: str, *, max_depth: int = 30
) -> DataFrame:
    """Train a deterministic decision tree on binarized pixels and return one row per node."""
    train = read_labelled_images(spark, data_dir, "digit_train")
    return grow_exact_tree(train, BINARIZE_THRESHOLD, max_depth=max_depth)


def tree_node_export(
    spark: SparkSession, data_dir: str, *, learner: TreeLearner = TREE
) -> DataFrame:
    """Train the decision tree on all training images and list its splits and leaves."""
    labels, nodes = _train_node_table(spark, data_dir, learner)
    if nodes is None:
        return inline_table(spark, [], _EXPORTED_NODE_SCHEMA)
    train_rows = nodes.agg(F.max(total("class_counts"))).first()[0]
    is_split = ~F.col("is_leaf")
    return describe_nodes(nodes, labels).select(
        node_path().alias("node_path"),
        F.when(is_split, F.col("pixel")).alias("pixel"),
        F.when(is_split, F.col("threshold")).alias("threshold"),
        F.col("train_images").alias("images"),
        F.col("predicted_label").cast("int"),
        F.col("train_correct").alias("correct"),
        "impurity",
        F.lit(train_rows).cast("long").alias("train_rows"),
    )


def forest_class_probabilities(
    spark: SparkSession, data_dir: str, *, learner: TreeLearner = FOREST
) -> DataFrame:
    """Train the forest on all training images and return each test image's class probabilities."""
    forest = _train(spark, data_dir, learner)
    scored = forest.score(read_complete_images(spark, data_dir, "digit_test"))
    by_class = scored.select(
        "*", F.posexplode(forest.label_array()).alias("index", "class_label")
    )
    return by_class.select(
        "image_id",
        F.col("class_label").cast("int"),
        F.get("probability", "index").alias("probability"),
        (F.col("index") == F.col("prediction")).alias("is_predicted"),
    )


def forest_pixel_importance(
    spark: SparkSession, data_dir: str, *, learner: TreeLearner = FOREST
) -> DataFrame:
    """Train the forest on all training images and return each pixel's feature importance."""
    _, nodes = _train_node_table(spark, data_dir, learner)
    cells = [(pixel, *divmod(pixel, IMAGE_SIZE)) for pixel in range(NUM_PIXELS)]
    grid = inline_table(spark, cells, "pixel int, grid_row int, grid_col int")
    if nodes is None:
        return grid.withColumn("importance", F.lit(0.0))
    return grid.join(pixel_importance(nodes), "pixel", "left").fillna(0.0, "importance")


def train_save_score_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: TreeLearner = FOREST,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save the forest, then score raw CSV lines with the reloaded model.

    Writes ``model``, ``predictions`` and ``quarantine``. A rerun reuses the saved model.
    """
    out = output_folder(spark, out_dir)
    model_folder = out / "model"
    if not model_folder.exists():
        save_classifier(_train(spark, data_dir, learner), model_folder)
    forest = load_classifier(spark, model_folder.path)

    lines = ensure_parallelism(read_table(spark, data_dir, "digit_lines"), "line_id")
    is_valid = F.col("status") == "ok"
    with cached(parse_unlabelled_lines(lines)) as parsed:
        out.publish("quarantine", parsed.filter(~is_valid).drop("features"))
        scored = forest.score(parsed.filter(is_valid))
        return out.deliver(
            "predictions",
            scored.select("line_id", "file_name", "predicted_label", "confidence"),
        )


def tree_depth_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = (5, 10, 20, 30),
    folds: int = 3,
    learner: TreeLearner = TREE,
) -> DataFrame:
    """Select the tree depth by cross-validation, breaking ties by the smallest depth.

    A shallow greedy tree equals a deeper one truncated to that depth, so each fold trains a single
    tree and truncates it to each candidate depth.
    """
    learner = replace(learner, max_depth=max(depths))
    with packed_labelled_images(spark, data_dir, "digit_train") as images:

        def evaluate_fold(fold: int) -> list[tuple]:
            is_test = assign_fold("image_id", folds) == fold
            train = images.filter(~is_test)
            test = images.filter(is_test)
            tree = train_classifier(train, learner)
            pruned = [
                Classifier(tree.labels, tree.model and tree.model.cut_at(d))
                for d in depths
            ]
            train_rows, (test_rows, *correct_counts) = train.count(), _count_correct(
                pruned, test
            )
            return [
                (d, fold, train_rows, test_rows, n)
                for d, n in zip(depths, correct_counts)
            ]

        rows = [
            row
            for rows in run_concurrently(spark, evaluate_fold, range(folds))
            for row in rows
        ]

    schema = "max_depth int, fold int, train_rows long, test_rows long, correct long"
    # Sum in fold order so that depths with equal accuracies get identical floating-point means.
    depth_window = (
        Window.partitionBy("max_depth")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_window = Window.orderBy(F.desc("mean_accuracy"), "max_depth")
    return (
        _with_accuracy(inline_table(spark, rows, schema))
        .withColumn("mean_accuracy", F.avg("accuracy").over(depth_window))
        .withColumn(
            "chosen", F.isnotnull("mean_accuracy") & (F.rank().over(rank_window) == 1)
        )
    )


def tree_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 20, 50, 100),
    learner: TreeLearner = TREE,
) -> DataFrame:
    """Compute the tree's test accuracy for each training sample percentage."""
    with (
        packed_labelled_images(spark, data_dir, "digit_train") as train,
        packed_labelled_images(spark, data_dir, "digit_test") as test,
    ):

        def evaluate_sample(pct: int) -> tuple:
            sample = train.filter(in_sample("image_id", pct / 100))
            return (
                pct,
                sample.count(),
                *_count_correct([train_classifier(sample, learner)], test),
            )

        rows = run_concurrently(spark, evaluate_sample, percents)
    schema = "sample_pct int, train_rows long, test_rows long, correct long"
    return _with_accuracy(inline_table(spark, rows, schema))


def _train(spark: SparkSession, data_dir: str, learner: TreeLearner) -> Classifier:
    with packed_labelled_images(spark, data_dir, "digit_train") as train:
        return train_classifier(train, learner)


def _train_node_table(
    spark: SparkSession, data_dir: str, learner: TreeLearner
) -> tuple[tuple[str, ...], DataFrame | None]:
    """Train a model and return its labels and node table (None if there is no training data)."""
    with packed_labelled_images(spark, data_dir, "digit_train") as train:
        labels, examples = index_labels(train)
        return labels, learner.grow(examples, len(labels)) if labels else None


def _count_correct(
    classifiers: Sequence[Classifier], test: DataFrame
) -> list[int | None]:
    """Return the test row count, followed by each classifier's correct prediction count.

    A classifier's count is None if the test set is empty or it has no trained model.
    """
    by_column = {f"predicted_{i}": clf for i, clf in enumerate(classifiers)}
    count_exprs = [F.count_if(F.col(name) == label_text()) for name in by_column]
    test_rows, *counts = (
        predict_labels(test, by_column).agg(F.count("*"), *count_exprs).first()
    )
    return [test_rows] + [
        count if test_rows and clf.model else None
        for clf, count in zip(classifiers, counts)
    ]


def _with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumn("accuracy", percent(F.col("correct"), F.col("test_rows")))

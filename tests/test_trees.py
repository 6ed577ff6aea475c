"""Tests for decision tree and random forest training and reporting jobs."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from modelyard.operators import exact_tree, forest_reports
from modelyard.operators.exact_tree import grow_exact_tree
from modelyard.plans import stored_classifiers, tree_training
from modelyard.plans.inputs import read_labelled_images
from modelyard.sources.tables import inline_table
from tests import brute_force
from tests.comparing import assert_same_rows, physical_plan
from tests.tables import image, read_rows, write_tables


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_exact_tree_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels, pixels = brute_force.labelled_images(data_dir, "digit_train")
    tree_df = tree_training.binarized_gini_tree(spark, data_dir)
    assert_same_rows(
        tree_df.collect(), brute_force.gini_tree(labels, pixels > 127.5, 30)
    )


@pytest.mark.parametrize(
    ("tables", "max_depth", "rows_per_task"),
    [("small_tables", 30, 25), ("small_tables", 2, 25), ("awkward_tables", 30, 2)],
)
def test_exact_tree_matches_brute_force_when_nodes_span_tasks(
    spark, request, tables, max_depth, rows_per_task
):
    data_dir = request.getfixturevalue(tables)
    labels, pixels = brute_force.labelled_images(data_dir, "digit_train")
    images_df = read_labelled_images(spark, data_dir, "digit_train")
    tree_df = grow_exact_tree(
        images_df, 127.5, max_depth=max_depth, rows_per_task=rows_per_task
    )
    assert_same_rows(
        tree_df.collect(), brute_force.gini_tree(labels, pixels > 127.5, max_depth)
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_exported_node_stats_match_training_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels, pixels = brute_force.labelled_images(data_dir, "digit_train")
    nodes = sorted(tree_training.tree_node_export(spark, data_dir).collect())
    node_masks = {"": np.ones(len(labels), dtype=bool)}
    for node in nodes:
        mask = node_masks.pop(node.node_path)
        counts = Counter(labels[mask].tolist())
        assert (node.images, node.train_rows) == (mask.sum(), len(labels))
        assert node.correct == counts[node.predicted_label] == max(counts.values())
        class_probs = np.array(list(counts.values())) / node.images
        assert node.impurity == pytest.approx(1 - class_probs @ class_probs)
        if node.pixel is not None:
            left = pixels[:, node.pixel] <= node.threshold
            node_masks |= {
                node.node_path + "L": mask & left,
                node.node_path + "R": mask & ~left,
            }
    assert not node_masks
    if tables == "medium_tables":
        assert sum(node.correct for node in nodes if node.pixel is None) >= 0.97 * len(
            labels
        )


def test_tree_rules_are_independent_of_batch_size(spark, small_tables, monkeypatch):
    expected = stored_classifiers.tree_rules(spark, small_tables).collect()
    monkeypatch.setattr(forest_reports, "ROUTES_AT_ONCE", 7)
    assert_same_rows(
        stored_classifiers.tree_rules(spark, small_tables).collect(), expected
    )


def test_splitting_large_nodes_shuffles_only_aggregated_counts(spark):
    df = inline_table(
        spark, [("", 1, [1])], "node_path string, label int, bits array<tinyint>"
    )
    plan = physical_plan(exact_tree._split_nodes(df, 30))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("bits" in columns for columns in shuffle_inputs)


def test_forest_probabilities_sum_to_one_and_predictions_are_accurate(
    spark, medium_tables
):
    rows = tree_training.forest_class_probabilities(spark, medium_tables).toPandas()
    ids, labels, _ = brute_force.complete_images(medium_tables, "digit_test")
    classes = set(brute_force.labelled_images(medium_tables, "digit_train")[0])
    assert len(rows) == len(ids) * len(classes)
    by_image = rows.groupby("image_id")["probability"]
    np.testing.assert_allclose(by_image.sum(), 1)
    predicted = (
        rows[rows.is_predicted]
        .set_index("image_id", verify_integrity=True)
        .sort_index()
    )
    np.testing.assert_allclose(predicted.probability, by_image.max())
    true_labels = {
        image_id: label for image_id, label in zip(ids, labels) if label is not None
    }
    matches = [
        predicted.class_label[image_id] == label
        for image_id, label in true_labels.items()
    ]
    assert np.mean(matches) >= 0.9


def test_feature_importance_is_concentrated_in_center_and_zero_for_constants(
    spark, small_tables
):
    grid = (
        tree_training.forest_pixel_importance(spark, small_tables)
        .orderBy("pixel")
        .toPandas()
    )
    _, pixels = brute_force.labelled_images(small_tables, "digit_train")
    assert (28 * grid.grid_row + grid.grid_col).tolist() == list(range(784))
    assert grid.importance.sum() == pytest.approx(1)
    assert grid.importance.between(0, 0.1).all()
    assert not grid.importance[np.ptp(pixels, axis=0) == 0].any()
    center_mask = grid.grid_row.between(4, 23) & grid.grid_col.between(4, 23)
    assert grid.importance[center_mask].sum() >= 0.85


def test_cross_validation_holds_out_each_image_once_and_selects_best_depth(
    spark, medium_tables
):
    rows = tree_training.tree_depth_cross_validation(spark, medium_tables).toPandas()
    ids, labels, _ = brute_force.complete_images(medium_tables, "digit_train")
    labelled_ids = [
        image_id for image_id, label in zip(ids, labels) if label is not None
    ]
    fold_sizes = Counter(brute_force.key_hash(key) % 3 for key in labelled_ids)
    assert rows.test_rows.tolist() == [fold_sizes[fold] for fold in rows.fold]
    assert (rows.train_rows + rows.test_rows == fold_sizes.total()).all()
    mean_accuracy = (100 * rows.correct / rows.test_rows).groupby(rows.max_depth).mean()
    np.testing.assert_allclose(rows.mean_accuracy, mean_accuracy[rows.max_depth])
    assert rows.max_depth[rows.chosen].tolist() == [mean_accuracy.idxmax()] * 3
    assert 70 <= mean_accuracy.max() <= 99


def test_cross_validation_selects_no_depth_when_train_or_test_set_is_empty(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, digit_train=[image(1, 3, {})])
    rows = tree_training.tree_depth_cross_validation(spark, data_dir).collect()
    assert len(rows) == 12
    assert {(row.correct, row.mean_accuracy, row.chosen) for row in rows} == {
        (None, None, False)
    }


def test_accuracy_increases_with_sample_size(spark, medium_tables):
    curve = sorted(tree_training.tree_learning_curve(spark, medium_tables).collect())
    ids, labels, _ = brute_force.complete_images(medium_tables, "digit_train")
    labelled_ids = [
        image_id for image_id, label in zip(ids, labels) if label is not None
    ]
    for row in curve:
        fraction = row.sample_pct / 100
        assert row.train_rows == sum(
            brute_force.in_sample(key, fraction) for key in labelled_ids
        )
        assert row.train_rows < 300 or row.accuracy >= 55
    assert curve[-1].accuracy > curve[0].accuracy


def test_csv_predictions_match_label_in_first_field(spark, medium_tables):
    lines = {row[0]: row[3] for row in read_rows(medium_tables, "digit_lines")}
    scored = tree_training.train_save_score_csv(spark, medium_tables).collect()
    pairs = [
        (lines[row.line_id].split(",")[0].strip(), row.predicted_label)
        for row in scored
    ]
    assert (
        np.mean([label == predicted for label, predicted in pairs if len(label) == 1])
        >= 0.85
    )


def test_unbalanced_subtree_peak_memory_is_under_3x_packed_input_size():
    binary_pixels = np.eye(40_000, 784, dtype=bool)
    labels = (np.arange(len(binary_pixels)) < 30).astype(np.int32)
    batch = pa.record_batch(
        {"label": labels, "bits": exact_tree._pack_bits(binary_pixels)}
    )
    tracemalloc.start()
    try:
        nodes = list(exact_tree._grow_subtree("", [batch], 30))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(nodes) == 61 and peak_bytes < 3 * batch.nbytes

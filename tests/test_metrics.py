"""Tests for properties of the evaluation jobs that cannot be expressed in SQL."""

import numpy as np
import pytest

from modelyard.plans import evaluation
from modelyard.plans.inputs_sql import SCORED_CTE
from tests.comparing import run_sql


def macro_f1(actual: np.ndarray, predicted: np.ndarray) -> float:
    scores = [
        200
        * np.sum((actual == label) & (predicted == label))
        / (np.sum(actual == label) + np.sum(predicted == label))
        for label in np.unique(actual)
    ]
    return np.mean(scores)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_f1_interval_matches_reference_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = "model_id, label, coalesce(predicted_label::INT, -99) AS predicted"
    statement = (
        f"WITH {SCORED_CTE} SELECT {columns} FROM scored WHERE known_label ORDER BY ALL"
    )
    labeled_scores = run_sql(statement, data_dir)
    intervals = sorted(evaluation.f1_bootstrap_interval(spark, data_dir).collect())
    rng = np.random.default_rng(0)
    for row, (model_id, rows) in zip(
        intervals, labeled_scores.to_pandas().groupby("model_id"), strict=True
    ):
        actual, predicted = rows.label.to_numpy(), rows.predicted.to_numpy()
        resample_indices = rng.integers(len(rows), size=(2_000, len(rows)))
        bootstrap_scores = [
            macro_f1(actual[indices], predicted[indices])
            for indices in resample_indices
        ]
        bounds = np.quantile(bootstrap_scores, [0.005, 0.06, 0.94, 0.995])
        assert row[:3] == (
            model_id,
            len(rows),
            pytest.approx(macro_f1(actual, predicted)),
        )
        assert bounds[0] <= row.lower_f1 <= bounds[1]
        assert bounds[2] <= row.upper_f1 <= bounds[3]
    assert (
        sorted(evaluation.f1_bootstrap_interval(spark, data_dir).collect()) == intervals
    )


def test_sql_transform_accepts_custom_statement(spark, awkward_tables):
    statement = "SELECT count_if(correct) FROM __THIS__"
    count_df = evaluation.scored_sql_transform(
        spark, awkward_tables, statement=statement
    )
    assert (
        count_df.first()[0]
        == evaluation.scored_sql_transform(spark, awkward_tables).count()
    )


def test_confusion_matrix_is_sorted(spark, awkward_tables):
    keys = [
        row[:2] for row in evaluation.confusion_matrix(spark, awkward_tables).collect()
    ]
    assert keys == sorted(keys)

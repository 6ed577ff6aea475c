"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from modelyard.operators import execution
from modelyard.plans import (
    digit_preparation,
    digit_preparation_sql,
    evaluation,
    evaluation_sql,
    point_preparation,
    point_preparation_sql,
    stored_classifiers,
    stored_classifiers_sql,
    stored_clusters,
    stored_clusters_sql,
    survival,
    survival_sql,
)
from modelyard.streaming import classifiers, clusters, cohorts, results_sql
from tests.comparing import assert_same_table, run_sql

STATEMENTS = {
    digit_preparation.digit_csv_ingest: digit_preparation_sql.LINE_STATUSES,
    digit_preparation.digit_csv_schema: digit_preparation_sql.INFERRED_COLUMNS,
    digit_preparation.digit_sample: digit_preparation_sql.SAMPLED_IMAGES,
    digit_preparation.digit_row_counts: digit_preparation_sql.IMAGES_PER_LABEL,
    digit_preparation.feature_vectors: digit_preparation_sql.NONZERO_ENTRIES,
    digit_preparation.binarized_vectors: digit_preparation_sql.THRESHOLDED_BITS,
    digit_preparation.label_dictionary: digit_preparation_sql.LABELS_BY_FREQUENCY,
    digit_preparation.label_encode: digit_preparation_sql.ENCODED_LABELS,
    digit_preparation.pixel_profile: digit_preparation_sql.PIXEL_STATISTICS,
    digit_preparation.pixel_bin_edges: digit_preparation_sql.PIXEL_QUANTILES,
    digit_preparation.pixel_best_splits: digit_preparation_sql.BEST_GINI_SPLITS,
    stored_classifiers.forest_scoring: stored_classifiers_sql.FOREST_PREDICTIONS,
    stored_classifiers.network_scoring: stored_classifiers_sql.NETWORK_PREDICTIONS,
    stored_classifiers.tree_rules: stored_classifiers_sql.NODE_RULES,
    stored_classifiers.forest_size_curve: stored_classifiers_sql.ACCURACY_BY_FOREST_SIZE,
    stored_classifiers.writer_accuracy: stored_classifiers_sql.ACCURACY_BY_WRITER,
    evaluation.prediction_decode: evaluation_sql.DECODED_SCORES,
    evaluation.scored_sql_transform: evaluation_sql.CORRECT_SCORES,
    evaluation.scored_preview: evaluation_sql.FIRST_SCORES_BY_LABEL,
    evaluation.model_accuracy: evaluation_sql.ACCURACY_BY_MODEL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_COUNTS,
    evaluation.class_precision_recall: evaluation_sql.PRECISION_AND_RECALL,
    evaluation.confident_errors: evaluation_sql.MOST_CONFIDENT_MISTAKES,
    evaluation.confidence_calibration: evaluation_sql.ACCURACY_BY_CONFIDENCE,
    evaluation.probability_quality: evaluation_sql.PROBABILITY_LOSSES,
    evaluation.class_roc_auc: evaluation_sql.ROC_AUC,
    evaluation.model_pair_comparison: evaluation_sql.PAIRED_OUTCOMES,
    evaluation.ensemble_vote: evaluation_sql.MAJORITY_VOTES,
    point_preparation.point_lines_parse: point_preparation_sql.PARSED_VALUES,
    point_preparation.point_source_check: point_preparation_sql.LINE_COUNTS_BY_SOURCE,
    stored_clusters.kmeans_assign: stored_clusters_sql.NEAREST_CENTERS,
    stored_clusters.kmeans_cost: stored_clusters_sql.COST_BY_CENTER,
    stored_clusters.kmeans_silhouette: stored_clusters_sql.MEAN_SILHOUETTES,
    stored_clusters.kmeans_outliers: stored_clusters_sql.FARTHEST_POINTS,
    survival.lifetimes_validate: survival_sql.ROW_VALIDATION,
    survival.lifetimes_upsert: survival_sql.MERGED_LIFETIMES,
    survival.weibull_quantiles: survival_sql.PREDICTED_QUANTILES,
    survival.weibull_expected_events: survival_sql.EXPECTED_EVENTS,
    survival.weibull_concordance: survival_sql.CONCORDANT_PAIRS,
    survival.cohort_survival_curves: survival_sql.KAPLAN_MEIER_CURVES,
    classifiers.stream_digit_scoring: results_sql.LINE_PREDICTIONS,
    classifiers.stream_daily_accuracy: results_sql.ACCURACY_BY_DAY,
    classifiers.stream_confusion_counts: results_sql.LATEST_CONFUSION_COUNTS,
    clusters.stream_point_assignment: results_sql.COST_BY_SOURCE,
    clusters.stream_cluster_drift: results_sql.DRIFT_BY_WINDOW,
    cohorts.stream_cohort_status: results_sql.EVENT_RATE_BY_COHORT,
}


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(job(spark, data_dir), run_sql(STATEMENTS[job], data_dir))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        digit_preparation.digit_csv_schema,
        digit_preparation.label_encode,
        digit_preparation.pixel_best_splits,
        evaluation.class_roc_auc,
        survival.lifetimes_upsert,
        classifiers.stream_daily_accuracy,
        classifiers.stream_confusion_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_with_many_partitions_and_no_broadcast(
    spark, awkward_tables, job, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", -1)
    assert_same_table(
        job(spark, awkward_tables), run_sql(STATEMENTS[job], awkward_tables)
    )

"""Tests for the point and survival reports against brute-force Python references."""

import math
from statistics import fmean

import numpy as np
from pyspark.sql import functions as F

from modelyard.plans import point_preparation, stored_clusters, survival
from modelyard.streaming import clusters
from tests.brute_force import (
    group_rows,
    positions,
    valid_readings,
    squared_distances,
    valid_lifetimes,
)
from tests.comparing import assert_same_rows
from tests.tables import make_model_tables, write_tables

CENTERS = dict(
    sorted(
        (row[1], row[2:]) for row in make_model_tables()["model_centers"] if row[0] == 8
    )
)


def distance_to_center(reading, center_no):
    return math.sqrt(
        sum((a - b) ** 2 for a, b in zip(reading[2:4], CENTERS[center_no]))
    )


def group_by_nearest_center(data_dir):
    return group_rows(
        valid_readings(data_dir),
        lambda row: min(
            CENTERS, key=lambda center_no: distance_to_center(row, center_no)
        ),
    )


def test_source_check_counts_line_types_per_source(spark, tmp_path):
    lines = [
        (1, "1,2,"),
        (1, " 3 ,\t4"),
        (2, "1,2"),
        (2, "1,2,3"),
        (2, "x"),
        (2, "5"),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path, point_lines=[(line_id, *line) for line_id, line in enumerate(lines)]
    )
    expected = [
        (1, 2, 2, 0, 0, 2, None),
        (2, 4, 1, 2, 1, 3, 3),
        (None, 1, 0, 0, 1, None, 6),
    ]
    assert_same_rows(
        point_preparation.point_source_check(spark, data_dir).collect(), expected
    )


def test_silhouette_scores_match_pairwise_reference(spark, awkward_tables):
    points_by_center = {
        center_no: positions(rows)
        for center_no, rows in group_by_nearest_center(awkward_tables)
    }
    scores_by_center = {}
    for center_no, points in points_by_center.items():
        intra_distances = squared_distances(points, points).sum(axis=1) / max(
            len(points) - 1, 1
        )
        other_clusters = (
            other
            for other_no, other in points_by_center.items()
            if other_no != center_no
        )
        inter_distances = np.min(
            [squared_distances(points, other).mean(axis=1) for other in other_clusters],
            axis=0,
        )
        scores_by_center[center_no] = (
            (inter_distances - intra_distances)
            / np.maximum(intra_distances, inter_distances)
            * (len(points) > 1)
        )
    overall_score = fmean(np.concatenate(list(scores_by_center.values())))
    expected = [
        (cluster, len(scores), fmean(scores), overall_score)
        for cluster, scores in scores_by_center.items()
    ]
    assert_same_rows(
        stored_clusters.kmeans_silhouette(spark, awkward_tables).collect(), expected
    )


def test_outliers_are_farthest_points_in_each_cluster(spark, awkward_tables):
    expected = []
    for center_no, rows in group_by_nearest_center(awkward_tables):
        farthest = sorted(
            rows, key=lambda row: (-distance_to_center(row, center_no), row[0])
        )[:100]
        expected += [
            (center_no, rank, *row[:2], distance_to_center(row, center_no))
            for rank, row in enumerate(farthest, 1)
        ]
    assert_same_rows(
        stored_clusters.kmeans_outliers(spark, awkward_tables).collect(), expected
    )


def test_drift_matches_sliding_window_reference(spark, awkward_tables):
    slide_seconds, expected = 6 * 3600, []
    for center_no, rows in group_by_nearest_center(awkward_tables):
        bucketed_rows = (
            (int(row[4].timestamp() // slide_seconds), row) for row in rows if row[4]
        )
        windowed_rows = [
            ((bucket - offset) * slide_seconds, row)
            for bucket, row in bucketed_rows
            for offset in range(4)
        ]
        for window_start, window in group_rows(windowed_rows, lambda pair: pair[0]):
            mean = positions([row for _, row in window]).mean(axis=0).tolist()
            cost = fmean(distance_to_center(row, center_no) ** 2 for _, row in window)
            expected.append(
                (
                    window_start,
                    center_no,
                    len(window),
                    *mean,
                    math.dist(mean, CENTERS[center_no]),
                    cost,
                )
            )
    drift_df = clusters.stream_cluster_drift(spark, awkward_tables)
    assert_same_rows(
        drift_df.withColumn("window_start", F.unix_seconds("window_start")).collect(),
        expected,
    )


def test_survival_curves_match_kaplan_meier_reference(spark, awkward_tables):
    expected = []
    for cohort, rows in group_rows(valid_lifetimes(awkward_tables), lambda row: row[1]):
        event_times = [row[2] for row in rows if row[3]]
        survival_probability = 1.0
        for time in sorted(set(event_times)):
            at_risk = sum(row[2] >= time for row in rows)
            events = event_times.count(time)
            survival_probability *= 1 - events / at_risk
            expected.append((cohort, time, at_risk, events, survival_probability))
    assert_same_rows(
        survival.cohort_survival_curves(spark, awkward_tables).collect(), expected
    )

"""Tests for k-means fitting and refitting against NumPy and MLlib references."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from modelyard.errors import ConvergenceError, MalformedModelError, StaleOutputError
from modelyard.operators import kmeans
from modelyard.operators.features import as_vector
from modelyard.operators.kmeans import fit_kmeans
from modelyard.operators.lloyd import nearest
from modelyard.plans import clustering, stored_clusters
from modelyard.plans.inputs_sql import POINT_VALUES_CTE
from modelyard.sources.models import load_centers, load_clusterings
from modelyard.sources.storage import Folder
from modelyard.sources.tables import inline_table
from tests import brute_force
from tests.brute_force import positions, valid_readings, squared_distances
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stop_before_publishing
from tests.tables import (
    BASE_TIMESTAMP,
    NAN,
    make_edge_case_tables,
    read_rows,
    make_model_tables,
    write_tables,
)

TABLE_FIXTURES = ["small_tables", "awkward_tables", "empty_tables"]


def create_points_df(spark, points):
    return inline_table(spark, zip(points), "features array<double>")


def best_mllib_cost(spark, points: np.ndarray, k: int) -> float:
    vectors_df = as_vector(create_points_df(spark, points)).coalesce(1)
    return min(
        KMeans(k=k, seed=seed).fit(vectors_df).summary.trainingCost for seed in range(4)
    )


def assert_converged(rows: list, points: np.ndarray) -> None:
    """Assert that centers are indexed in sorted order and each is the mean of its assigned points."""
    rows = sorted(rows, key=lambda row: row.cluster)
    centers = [(row.x, row.y) for row in rows]
    assert [row.cluster for row in rows] == list(range(len(rows)))
    assert centers == sorted(centers)
    distances = squared_distances(points, np.array(centers))
    for row in rows:
        cluster_points = points[distances.argmin(axis=1) == row.cluster]
        assert (row.points, row.total_points) == (len(cluster_points), len(points))
        assert np.linalg.norm(cluster_points.mean(axis=0) - (row.x, row.y)) <= 0.01
        assert row.cost == pytest.approx(distances.min(axis=1).sum())


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_text_line_clustering_matches_best_mllib_cost(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    parsed = run_sql(
        f"WITH {POINT_VALUES_CTE} SELECT numbers FROM point_values", data_dir
    )
    lines = parsed["numbers"].to_pylist()
    points = np.array([numbers for numbers in lines if len(numbers or []) == 2])
    rows = sorted(
        clustering.points_kmeans_job(spark, data_dir, out_dir=tmp_path).collect()
    )

    assert_converged(rows, points)
    assert rows[0].cost <= 1.01 * best_mllib_cost(spark, points, 3)
    probe_cluster = np.argmin([(row.x - 30) ** 2 + (row.y - 10.5) ** 2 for row in rows])
    assert [row.holds_probe for row in rows] == [
        cluster == probe_cluster for cluster in range(3)
    ]
    out_folder = Folder(spark, str(tmp_path))
    assert (
        out_folder.read("quarantine").count()
        == rows[0].rejected_lines
        == len(lines) - len(points)
    )
    assert out_folder.read("preview").count() == 5


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_k_sweep_converges_with_decreasing_cost(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = positions(valid_readings(data_dir))
    rows = clustering.kmeans_k_sweep(spark, data_dir).collect()
    rows_by_k = {k: [row for row in rows if row.k == k] for k in range(2, 11)}
    for k, clusters in rows_by_k.items():
        assert len(clusters) == k
        assert_converged(clusters, points)
    assert all(
        previous[0].cost > current[0].cost
        for previous, current in pairwise(rows_by_k.values())
    )
    assert all(
        rows_by_k[k][0].cost <= 1.01 * best_mllib_cost(spark, points, k) for k in (3, 8)
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_sampled_fit_is_evaluated_on_all_points(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = positions(valid_readings(data_dir))
    rows = sorted(clustering.kmeans_sampled_fit(spark, data_dir).collect())
    centers = np.array([(row.x, row.y) for row in rows])
    distances = squared_distances(points, centers)
    sample = positions(
        [row for row in valid_readings(data_dir) if brute_force.in_sample(row[0], 0.2)]
    )
    assert [row.points for row in rows] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()
    totals = (distances.min(axis=1).sum(), len(sample), len(points))
    assert_same_rows({row[-3:] for row in rows}, [totals])
    cost_on_sample = squared_distances(sample, centers).min(axis=1).sum()
    assert cost_on_sample <= 1.01 * best_mllib_cost(spark, sample, 3)
    # In the edge-case data, the cost is dominated by one outlier that is not in the sample.
    if tables == "medium_tables":
        assert rows[0].cost <= 1.02 * best_mllib_cost(spark, points, 3)


def test_center_count_is_capped_at_distinct_point_count(spark):
    points_df = create_points_df(
        spark, [[0.0, 1.0]] * 50 + [[-0.0, 1.0], [5.0, 5.0]]
    ).repartition(4)
    fits_by_k = fit_kmeans(points_df, "features", [1, 3])
    assert fits_by_k[3].centers.tolist() == [[0, 1], [5, 5]]
    assert (fits_by_k[3].sizes.tolist(), fits_by_k[3].cost) == ([51, 1], 0)
    assert fits_by_k[1].sizes.tolist() == [52]


def test_small_outlier_cluster_gets_its_own_center(spark):
    inliers = np.random.default_rng(0).normal(size=(20_000, 2))
    points_df = create_points_df(
        spark, np.vstack([inliers, [[5_000.0, 5_000.0], [5_001.0, 5_000.0]]])
    )
    assert fit_kmeans(points_df, "features", [2])[2].sizes.tolist() == [20_000, 2]


def test_fit_is_independent_of_partitioning(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(1).uniform(size=(2_000, 3))
    )
    single_partition_fit, multi_partition_fit = (
        fit_kmeans(points_df.repartition(n), "features", [6])[6] for n in (1, 7)
    )
    np.testing.assert_allclose(
        single_partition_fit.centers, multi_partition_fit.centers
    )


def assert_clusters_converged(
    spark, assignments, vectors: dict, k: int, out_dir
) -> None:
    assignments = sorted(assignments.collect())
    assert [row[0] for row in assignments] == sorted(vectors)
    points = np.array([vectors[row[0]] for row in assignments], dtype=np.float64)
    cluster_ids = np.array([row.cluster for row in assignments])
    assert list(dict.fromkeys(cluster_ids)) == list(range(k))
    means = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = squared_distances(points, means)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    np.testing.assert_allclose(
        [row.squared_distance for row in assignments],
        assigned_distances,
        rtol=1e-7,
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == cluster_ids).all()
    labeled_points = np.column_stack([points, cluster_ids])
    assert len(np.unique(labeled_points, axis=0)) == len(np.unique(points, axis=0))
    centers = sorted(Folder(spark, str(out_dir)).read("centers").collect())
    np.testing.assert_allclose([row.center for row in centers], means, atol=1e-9)
    assert centers[0].total_cost == pytest.approx(assigned_distances.sum())


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_image_clustering_converges(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    ids, _, pixels = brute_force.complete_images(data_dir, "digit_train")
    assignments_df = clustering.digit_image_clusters(spark, data_dir, out_dir=tmp_path)
    assert_clusters_converged(
        spark, assignments_df, dict(zip(ids, pixels)), 10, tmp_path
    )
    if tables == "medium_tables":
        top_label_counts = (
            assignments_df.toPandas()
            .value_counts(["cluster", "label"])
            .groupby("cluster")
            .max()
        )
        assert top_label_counts.sum() >= 0.45 * len(ids)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_embedding_clustering_converges_on_valid_vectors(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    vectors = {
        vec_id: vector
        for vec_id, vector, _ in read_rows(data_dir, "embeddings")
        if len(vector or []) == 64 and np.isfinite(np.array(vector, dtype=float)).all()
    }
    assignments_df = clustering.embedding_clusters(spark, data_dir, out_dir=tmp_path)
    assert_clusters_converged(spark, assignments_df, vectors, 3, tmp_path)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_refine_matches_reference_lloyd_and_saves_new_model(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    initial_centers = load_centers(spark, data_dir)
    final_centers = brute_force.lloyd(
        positions(valid_readings(data_dir)), initial_centers.places
    )
    expected = [
        (center_no, x, y, float(np.hypot(x - initial[0], y - initial[1])), size, cost)
        for center_no, initial, (x, y, size, cost) in zip(
            initial_centers.numbers, initial_centers.places, final_centers
        )
    ]
    refined_df = stored_clusters.kmeans_refine(spark, data_dir, out_dir=tmp_path)
    assert_same_rows(refined_df.collect(), expected)
    ((model_id, saved_centers),) = load_clusterings(spark, tmp_path / "model").items()
    assert model_id == max(load_clusterings(spark, data_dir)) + 1
    assert_same_rows(saved_centers.rows(), [row[:3] for row in expected])


@pytest.mark.parametrize("max_rows_per_task", [500_000, 40])
@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_per_source_fit_matches_reference_lloyd(
    spark, request, tables, max_rows_per_task
):
    data_dir = request.getfixturevalue(tables)
    initial_centers = load_centers(spark, data_dir)
    rows = valid_readings(data_dir)
    expected = []
    for source_id in {row[1] for row in rows} - {None}:
        source_points = positions([row for row in rows if row[1] == source_id])
        final_centers = brute_force.lloyd(source_points, initial_centers.places)
        expected += [
            (source_id, center_no, *center)
            for center_no, center in zip(initial_centers.numbers, final_centers)
        ]
    fitted_df = stored_clusters.kmeans_per_source(
        spark, data_dir, max_rows_per_task=max_rows_per_task
    )
    assert_same_rows(fitted_df.collect(), expected)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_daily_update_applies_exponential_decay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    initial_centers = load_centers(spark, data_dir)
    timestamped_rows = [row for row in valid_readings(data_dir) if row[4] is not None]
    centers = initial_centers.places.copy()
    weights = np.zeros(len(initial_centers.numbers))
    expected = []
    for day in sorted({row[4].date() for row in timestamped_rows}):
        points = positions([row for row in timestamped_rows if row[4].date() == day])
        assignments = squared_distances(points, centers).argmin(axis=1)
        weights /= 2
        for i, center_no in enumerate(initial_centers.numbers):
            if size := int(np.sum(assignments == i)):
                centers[i] = weights[i] * centers[i] + points[assignments == i].sum(
                    axis=0
                )
                weights[i] += size
                centers[i] /= weights[i]
            expected.append((day, center_no, size, *centers[i], weights[i]))
    assert_same_rows(
        stored_clusters.kmeans_daily_update(spark, data_dir).collect(), expected
    )


def test_daily_update_resumes_after_failure(spark, awkward_tables, tmp_path):
    second_day = int(BASE_TIMESTAMP.timestamp()) // 86_400 + 1
    with stop_before_publishing(f"day_no={second_day}"):
        stored_clusters.kmeans_daily_update(spark, awkward_tables, out_dir=tmp_path)
    resumed_df = stored_clusters.kmeans_daily_update(
        spark, awkward_tables, out_dir=tmp_path
    )
    uninterrupted_df = stored_clusters.kmeans_daily_update(spark, awkward_tables)
    assert_same_rows(resumed_df.collect(), uninterrupted_df.collect())


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_radius_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    centers = load_centers(spark, data_dir)
    sq_distances = squared_distances(
        positions(valid_readings(data_dir)), centers.places
    )
    assignments = np.array(centers.numbers)[sq_distances.argmin(axis=1)]
    rows = stored_clusters.cluster_radius_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (cluster, pct) for cluster in assignments for pct in (50, 90, 99)
    }
    for center_no, pct, radius, num_points in rows:
        distances = np.sqrt(sq_distances.min(axis=1)[assignments == center_no])
        assert num_points == len(distances)
        assert np.sum(distances < radius) <= (pct / 100 + 0.002) * num_points + 1
        assert np.sum(distances <= radius) >= (pct / 100 - 0.002) * num_points - 1


@pytest.mark.parametrize("centers", [127, 128, 300])
def test_ties_resolve_to_lowest_center_no_for_any_center_count(
    spark, tmp_path, centers
):
    distant_centers = np.random.default_rng(0).uniform(50, 99, (centers - 2, 2))
    center_rows = [
        (1, center_no, *coords)
        for center_no, coords in enumerate([(0.0, 0.0), (2.0, 0.0), *distant_centers])
    ]
    tied_readings = [
        (point_id, 1, 1.0, y, BASE_TIMESTAMP)
        for point_id, y in enumerate(np.linspace(-1, 1, 1000))
    ]
    data_dir = write_tables(
        tmp_path, model_centers=center_rows, point_readings=tied_readings
    )
    for job_name in (
        "kmeans_cost",
        "kmeans_refine",
        "kmeans_per_source",
        "kmeans_daily_update",
    ):
        non_empty_df = getattr(stored_clusters, job_name)(spark, data_dir).where(
            "points > 0"
        )
        assert non_empty_df.select("center_no", "points").collect() == [(0, 1000)]


@pytest.mark.parametrize("shape", [(300, 2), (40, 9), (5, 784)])
def test_nearest_center_matches_brute_force(shape):
    rng = np.random.default_rng(0)
    centers = rng.integers(0, 3, shape) + 1e7
    points = rng.integers(0, 3, (2000, shape[1])) + 1e7
    centers[len(centers) // 2 :] += rng.uniform(1, 1e5, shape[1])
    indices, min_distances = nearest(points, centers)
    assert (
        indices.tolist() == squared_distances(points, centers).argmin(axis=1).tolist()
    )
    assert (
        min_distances.tolist()
        == squared_distances(points, centers).min(axis=1).tolist()
    )


def test_exhausting_max_repairs_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_REPAIRS", 0)
    with pytest.raises(ConvergenceError, match="0 tries"):
        fit_kmeans(create_points_df(spark, [[0.0], [1.0]]), "features", [2])


def test_resume_accepts_new_days_but_rejects_late_data(spark, tmp_path):
    rows = [row for row in make_edge_case_tables()["point_readings"] if row[4]]

    def run_daily_update(readings, out_dir=tmp_path / "out"):
        data_dir = write_tables(
            tmp_path / str(len(readings)),
            point_readings=readings,
            **make_model_tables(),
        )
        return stored_clusters.kmeans_daily_update(
            spark, data_dir, out_dir=out_dir
        ).collect()

    run_daily_update([row for row in rows if row[4].date() <= BASE_TIMESTAMP.date()])
    assert_same_rows(run_daily_update(rows), run_daily_update(rows, None))
    with pytest.raises(StaleOutputError, match="2026-03-02"):
        run_daily_update([*rows, (-1, 1, 0.0, 0.0, BASE_TIMESTAMP)])


def test_3d_model_is_saved_and_applied_to_new_points(spark, tmp_path):
    train_points = [[0.0, 0.0, 0.0], [0.0, 0.0, 2.0], [8.0, 0.0, 1.0], [1.0, 2.0], None]
    centers = clustering.cluster_vectors(
        create_points_df(spark, train_points), 2, 3, tmp_path / "fit"
    )
    assert centers.places.tolist() == [[0, 0, 1], [8, 0, 1]]
    new_points_df = create_points_df(
        spark, [[1.0, 1.0, 1.0], [4.0, 0.0, 1.0], [8.0, 3.0, 1.0], [NAN] * 3, [1.0]]
    )
    assignments_df = clustering.assign_vectors(
        new_points_df, tmp_path / "fit/model", tmp_path / "new"
    )
    assert sorted(assignments_df.collect()) == [(0, 2, 27), (0, 16, 27), (1, 9, 27)]
    for name in ("fit", "new"):
        out_folder = Folder(spark, str(tmp_path / name))
        assert (
            out_folder.read("counts").first(),
            out_folder.read("set_aside").count(),
        ) == ((3, 2), 2)
    with pytest.raises(MalformedModelError, match="plane"):
        centers.nearest()


def test_stored_cluster_jobs_accept_model_fitted_on_text_lines(
    spark, small_tables, tmp_path
):
    report_df = clustering.points_kmeans_job(spark, small_tables, out_dir=tmp_path)
    costs_df = stored_clusters.kmeans_cost(
        spark, small_tables, model_dir=tmp_path / "model"
    )
    assert_same_rows(
        costs_df["center_no", "x", "y"].collect(),
        report_df["cluster", "x", "y"].collect(),
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_assigns_test_images_to_nearest_training_center(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = clustering.vectors_kmeans_assign_job(spark, data_dir).toPandas()
    assignments = assignments.set_index(["dataset", "image_id"], verify_integrity=True)
    means = None
    for dataset in ("train", "test"):
        ids, _, pixels = brute_force.complete_images(data_dir, f"digit_{dataset}")
        rows = assignments.loc[dataset].loc[ids]
        if means is None:
            means = np.array(
                [pixels[rows.cluster == cluster].mean(axis=0) for cluster in range(10)]
            )
            assert rows.cost.max() <= 0.8 * len(pixels) * pixels.var(axis=0).sum()
        distances = squared_distances(pixels, means)
        assert len(rows) == len(assignments.loc[dataset])
        assert rows.cluster.tolist() == distances.argmin(axis=1).tolist()
        np.testing.assert_allclose(
            rows.squared_distance, distances.min(axis=1), rtol=1e-7
        )
        np.testing.assert_allclose(rows.cost, distances.min(axis=1).sum())

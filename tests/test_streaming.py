"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.plans.inputs_sql import valid_lifetimes_sql
from modelyard.sources.storage import Folder
from modelyard.sources.tables import inline_table
from modelyard.streaming import classifiers, clusters, cohorts, results_sql
from modelyard.streaming.runtime import STATE_SETTINGS, Pace, RunningTotals
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.stopping import stop_after_publishing, stop_before_publishing
from tests.tables import (
    BASE_TIMESTAMP,
    to_arrow_table,
    make_edge_case_tables,
    make_model_tables,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each job to (source table, first table published in each micro-batch, reference SQL).
STREAMS = {
    classifiers.stream_digit_scoring: (
        "digit_lines",
        "predictions",
        results_sql.LINE_PREDICTIONS,
    ),
    classifiers.stream_daily_accuracy: (
        "score_log",
        "daily_accuracy",
        results_sql.ACCURACY_BY_DAY,
    ),
    classifiers.stream_confusion_counts: (
        "score_log",
        "confusion_counts",
        results_sql.LATEST_CONFUSION_COUNTS,
    ),
    clusters.stream_point_assignment: (
        "point_lines",
        "assignments",
        results_sql.COST_BY_SOURCE,
    ),
    clusters.stream_cluster_drift: (
        "point_readings",
        "drift",
        results_sql.DRIFT_BY_WINDOW,
    ),
    cohorts.stream_cohort_status: (
        "lifetime_updates",
        "cohort_status",
        results_sql.EVENT_RATE_BY_COHORT,
    ),
}


class FileStreamSource:
    """A test data directory that simulates a stream by appending Parquet files to one table."""

    def __init__(self, base_dir, name):
        self.data_dir = write_tables(base_dir / "data", **make_model_tables())
        self.out_dir = base_dir / "out"
        self._name = name
        self._files = base_dir / "data" / f"{name}.parquet"
        self._files.mkdir()

    def deliver(self, rows):
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            to_arrow_table(self._name, rows), self._files / f"{file_index}.parquet"
        )

    def run(self, spark, job):
        return job(spark, self.data_dir, pace=ONE_FILE_PER_BATCH, out_dir=self.out_dir)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_is_independent_of_order_batching_and_restarts(spark, tmp_path, job):
    source_table, output_table, reference_sql = STREAMS[job]
    rows = make_edge_case_tables()[source_table]
    random.Random(4).shuffle(rows)
    source = FileStreamSource(tmp_path, source_table)
    initial_df = source.run(spark, job)
    assert initial_df.isEmpty()

    source.deliver(rows[0::3])
    assert_same_table(source.run(spark, job), run_sql(reference_sql, source.data_dir))
    source.deliver(rows[1::3])
    with stop_before_publishing(f"{output_table}/batch_no=1"):
        source.run(spark, job)
    with stop_after_publishing(f"{output_table}/batch_no=1"):
        source.run(spark, job)
    source.deliver([])
    source.deliver(rows[2::3])
    result_df = source.run(spark, job)
    assert_same_table(result_df, run_sql(reference_sql, source.data_dir))
    assert result_df.dtypes == initial_df.dtypes


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (classifiers.stream_digit_scoring, "predictions"),
        (clusters.stream_point_assignment, "assignments"),
    ],
)
def test_each_line_is_either_processed_or_quarantined(
    spark, awkward_tables, tmp_path, job, kept
):
    job(spark, awkward_tables, out_dir=tmp_path)
    out = Folder(spark, str(tmp_path))
    ids = [
        row.line_id for name in (kept, "quarantine") for row in out.read(name).collect()
    ]
    assert sorted(ids) == sorted(
        row[0] for row in make_edge_case_tables()[STREAMS[job][0]]
    )


def test_invalid_updates_are_quarantined(spark, awkward_tables, tmp_path):
    cohorts.stream_cohort_status(spark, awkward_tables, out_dir=tmp_path)
    valid_count = run_sql(
        valid_lifetimes_sql("lifetime_updates"), awkward_tables
    ).num_rows
    quarantined_count = Folder(spark, str(tmp_path)).read("quarantine").count()
    assert (
        quarantined_count
        == len(make_edge_case_tables()["lifetime_updates"]) - valid_count
    )


def test_corrected_extreme_duration_leaves_no_rounding_error(spark, tmp_path):
    source = FileStreamSource(tmp_path, "lifetime_updates")
    x = [0.0, 0.0]
    updates = [(1, 1, 7, 0.1, 1.0), (2, 2, 7, 1e300, 1.0), (3, 3, 8, 5e-324, 0.0)]
    source.deliver([(*update, x, None) for update in updates])
    initial_df = source.run(spark, cohorts.stream_cohort_status)
    assert sorted(row[:4] for row in initial_df.collect()) == [
        (7, 2, 2, 1e300),
        (8, 1, 0, 5e-324),
    ]
    source.deliver(
        [(0, 2, 7, 0.5, 0.0, x, BASE_TIMESTAMP), (4, 3, None, 2.0, 1.0, x, None)]
    )
    rows = source.run(spark, cohorts.stream_cohort_status).collect()
    assert_same_rows(
        rows, [(7, 2, 1, 0.6, 1 / 0.6), (None, 1, 1, 2.0, 0.5)], tolerance=1e-15
    )


def test_centers_update_per_batch_and_recover_after_restart(spark, tmp_path):
    source = FileStreamSource(tmp_path, "point_readings")
    initial_rows = [
        (1, 1, -1.0, 0.0, None),
        (2, 1, -3.0, 0.0, BASE_TIMESTAMP),
        (3, 1, None, 0.0, None),
    ]
    source.deliver(initial_rows)
    with stop_after_publishing("centers/batch_no=0"):
        source.run(spark, clusters.stream_kmeans_update)
    source.deliver(initial_rows)
    source.run(spark, clusters.stream_kmeans_update)
    source.deliver([*initial_rows, (4, 1, -6.0, 2.0, None)])
    history = (
        source.run(spark, clusters.stream_kmeans_update)
        .toPandas()
        .sort_values("batch_no")
    )

    updated_center = history[history.center_no == 2][["points", "x", "y", "weight"]]
    np.testing.assert_allclose(
        updated_center, [[2, -2, 0, 2], [0, -2, 0, 2], [1, -4, 1, 2]]
    )
    unchanged_center = history[history.center_no == 3][["points", "x", "y", "weight"]]
    np.testing.assert_allclose(unchanged_center, [[0, 2, 6, 0]] * 3)


def test_session_config_is_restored(spark, awkward_tables):
    classifiers.stream_daily_accuracy(spark, awkward_tables)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job", "table", "row_of"),
    [
        (
            clusters.stream_point_assignment,
            "totals",
            lambda row_id, key: (row_id, key, "1,1"),
        ),
        (
            cohorts.stream_cohort_status,
            "cohort_status",
            lambda row_id, key: (row_id, row_id, key, 1.0, 1.0, [0, 0], None),
        ),
    ],
)
def test_batch_writes_only_updated_keys(spark, tmp_path, job, table, row_of):
    source = FileStreamSource(tmp_path, STREAMS[job][0])
    source.deliver([row_of(i, i) for i in range(20)])
    source.run(spark, job)
    source.deliver([row_of(99, 7)])
    assert source.run(spark, job).count() == 20
    written_df = Folder(spark, str(source.out_dir)).read(f"{table}/batch_no=1")
    assert [row[0] for row in written_df.collect()] == [7]


def test_totals_read_only_latest_snapshot_and_later_batches(spark, tmp_path):
    schema = "key long, n long"
    totals = RunningTotals(
        Folder(spark, str(tmp_path)), "sums", ("key",), schema, batches_per_snapshot=2
    )
    batch_df = inline_table(spark, [(None, 1), (None, 2), (5, 10)], schema)
    totals.add(batch_df, 0)
    with stop_before_publishing("sums_snapshots/batch_no=1"):
        totals.add(batch_df, 1)
    for batch_id in (1, 2, 3, 3, 4):
        totals.add(batch_df, batch_id)
    assert_same_rows(totals.read().collect(), [(None, 15), (5, 50)])
    scanned_partitions = {
        "/".join(path.split("/")[-3:-1]) for path in totals.read().inputFiles()
    }
    assert scanned_partitions == {"sums_snapshots/batch_no=3", "sums/batch_no=4"}


@pytest.mark.parametrize(("bytes_per_batch", "weights"), [(1, [1, 1.5]), (None, [2])])
def test_trigger_config_controls_weight_decay_frequency(
    spark, tmp_path, bytes_per_batch, weights
):
    source = FileStreamSource(tmp_path, "point_readings")
    for point_id in range(2):
        source.deliver([(point_id, 1, 0.0, 0.0, None)])
    trigger_config = Pace(bytes_per_batch=bytes_per_batch)
    history_df = clusters.stream_kmeans_update(
        spark, source.data_dir, pace=trigger_config
    )
    assert (
        sorted(row.weight for row in history_df.where("center_no = 2").collect())
        == weights
    )

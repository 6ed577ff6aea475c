"""Tests that distributed operators return the same results regardless of partitioning."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.errors import TooLargeError
from modelyard.operators import blocks as blocks_module
from modelyard.operators import execution, fitting
from modelyard.operators.blocks import cached_blocks
from modelyard.operators.execution import (
    cached,
    collect_bounded,
    join_lookup,
    ensure_parallelism,
)
from modelyard.operators.fitting import fit_per_group, run_fits
from modelyard.operators.running import OrderedGroups
from modelyard.sources.tables import inline_table
from tests.comparing import assert_same_rows, physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_fallback_matches_broadcast_join(spark, how, monkeypatch):
    key = F.when(F.col("id") < 100, 0).when(F.col("id") < 290, F.col("id") % 7)
    df = spark.range(300).withColumn("key", key)
    lookup_df = inline_table(
        spark, [(0, "hot"), (1, "a"), (9, "unused")], "key long, name string"
    )
    broadcast_df = join_lookup(df, lookup_df, "key", how, salt_by="id")
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 10)
    salted_df = join_lookup(df, lookup_df, "key", how, salt_by="id")
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())
    assert_same_rows(broadcast_df.collect(), salted_df.collect())


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(TooLargeError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")


def test_cached_unpersists_unless_already_cached_by_caller(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, "id") is df


@pytest.mark.usefixtures("many_partitions")
def test_running_sums_carry_across_slices_of_skewed_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, None, 1, 1, 1, 2, i]), i, rng.randint(-5, 9))
        for i in range(600)
    ]
    ordered = OrderedGroups.of(
        inline_table(spark, rows, "key int, at int, n int"), ["key"], ["at"]
    )
    assert ordered.sliced.filter("key = 1").select("_slice").distinct().count() > 2

    value_col = F.col("n")
    summed = ordered.running_sums({"up": value_col}).running_sums(
        {"down": value_col}, reverse=True
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        reverse_sums = list(accumulate(reversed(values)))[::-1]
        expected += [
            (*row, prefix_sum, suffix_sum)
            for row, prefix_sum, suffix_sum in zip(
                group, accumulate(values), reverse_sums
            )
        ]
    assert_same_rows(summed.rows().collect(), expected)


@pytest.mark.parametrize("extreme", [0, 127, 128, -128, -129, 32_768, 2**31, -(2**63)])
def test_integer_downcasting_is_lossless(spark, extreme):
    df = inline_table(spark, [([extreme, 1],)], "values array<long>")
    with cached_blocks(df, "values") as blocks:
        assert blocks.total(lambda matrix: (matrix.tolist(),)) == ([[extreme, 1]],)


def test_tree_aggregation_merges_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "FAN_IN", 3)
    monkeypatch.setattr(blocks_module, "MAX_TASK_BYTES", 1)
    with cached_blocks(
        spark.range(0, 1000, numPartitions=20), F.array("id", F.lit(1))
    ) as blocks:
        assert blocks.tasks == 20
        (sums,) = blocks.total(lambda matrix: (matrix.sum(axis=0),))
    assert sums.tolist() == [499_500, 1000]


def test_block_totals_are_stable_after_cache_eviction(spark):
    with cached_blocks(spark.range(500), F.array(F.rand())) as blocks:
        expected = blocks.total(lambda matrix: (matrix.sum(),))
        spark.catalog.clearCache()
        assert blocks.total(lambda matrix: (matrix.sum(),)) == pytest.approx(expected)


@pytest.mark.parametrize("vectors", [[[1.0], [1.0, 2.0]], [[1.0], None], [[None]]])
def test_rejects_ragged_vectors_and_nulls(spark, vectors):
    df = inline_table(spark, zip(vectors), "values array<double>").coalesce(1)
    with pytest.raises(Exception, match="vector"), cached_blocks(df, "values"):
        pass


def test_fits_with_different_iteration_counts_share_passes(spark):
    def compute_power_sums(num_powers):
        sums = []
        for power in range(num_powers):
            sums += yield lambda matrix, power=power: (
                np.sum(matrix.astype(int) ** power),
            )
        return sums

    with cached_blocks(spark.range(4), F.array("id")) as blocks:
        results = run_fits(
            blocks,
            [compute_power_sums(3), compute_power_sums(0), compute_power_sums(1)],
        )
    assert results == [[4, 6, 14], [], [4]]


def test_large_groups_stay_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(fitting, "LARGE_GROUPS_AT_ONCE", 2)

    def count_rows_and_blocks():
        return [(yield lambda matrix: (len(matrix), 1))]

    key = F.when(F.col("id") < 900, F.col("id") % 3).when(F.col("id") < 990, 7)
    df = spark.range(0, 1000, numPartitions=20).withColumn("key", key)
    fitted_df = fit_per_group(
        df,
        "key",
        F.array("id"),
        count_rows_and_blocks,
        "n int, parts int",
        max_rows_per_task=90,
    )
    assert_same_rows(
        fitted_df.collect(), [(0, 300, 18), (1, 300, 18), (2, 300, 18), (7, 90, 1)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_many_large_groups_are_compacted_into_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_GROUPS_PER_TASK", 2)

    def count_rows_and_blocks():
        return [(yield lambda matrix: (len(matrix), 1))]

    df = spark.range(0, 900, numPartitions=30).withColumn("key", F.col("id") % 3)
    fitted_rows = fit_per_group(
        df,
        "key",
        F.array("id"),
        count_rows_and_blocks,
        "n int, parts int",
        max_rows_per_task=90,
    ).collect()
    assert_same_rows([row[:2] for row in fitted_rows], [(0, 300), (1, 300), (2, 300)])
    assert all(1 < row.parts <= 5 for row in fitted_rows)


def test_large_partial_sums_stay_within_fetch_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "MAX_TASK_BYTES", 1)
    monkeypatch.setattr(blocks_module, "MAX_FETCHED_BYTES", 300_000)
    weights = np.ones(10_000)
    fetched_tables = []
    to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        fetched_tables.append(to_arrow(df))
        return fetched_tables[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    with cached_blocks(spark.range(0, 100, numPartitions=10), F.array("id")) as blocks:
        (sums,) = blocks.total(lambda matrix: (len(matrix) * weights,))
    assert set(sums) == {100} and fetched_tables[0].nbytes <= 300_000


def test_driver_fetches_one_gradient_regardless_of_task_count(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "MAX_TASK_BYTES", 1)
    weights = np.ones(700_000, np.float32)
    fetched_tables = []
    to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        fetched_tables.append(to_arrow(df))
        return fetched_tables[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    with cached_blocks(spark.range(0, 96, numPartitions=12), F.array("id")) as blocks:
        (sums,) = blocks.total(lambda matrix: (len(matrix) * weights,))
    assert set(sums) == {96} and fetched_tables[0].nbytes < 1.1 * weights.nbytes


def test_arrow_batch_size_is_bounded_during_aggregation(spark, monkeypatch):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_measure = blocks_module._measure

    def check_batch_size(batch):
        if batch.nbytes > 36 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        blocks_module,
        "_measure",
        lambda *args: original_measure(*args[:-1], map(check_batch_size, args[-1])),
    )
    values = F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda i: F.xxhash64("id", i)
    )
    with cached_blocks(spark.range(0, 70_000, numPartitions=1), values) as blocks:
        assert blocks.total(lambda matrix: (len(matrix),)) == (70_000,)
    assert spark.conf.get(config_key, None) is None

"""Harrell's concordance index (C-index), computed exactly without materializing subject pairs."""

import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.execution import run_concurrently
from modelyard.operators.lifetimes import is_observed
from modelyard.operators.running import OrderedGroups, assign_range_buckets
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import inline_table

MAX_CELLS_PER_TASK = 8_000_000
MIN_CELLS_PER_TASK = 10_000


def concordance(
    subjects: DataFrame, score: Column, *, cells_per_task: int | None = None
) -> DataFrame:
    """Compute the C-index and the counts of concordant, tied and discordant pairs.

    A pair is comparable if one subject's event precedes the other's time. It is concordant if the
    subject that survived longer has the higher score.
    """
    cells = checkpoint(
        subjects.groupBy(F.col("label").alias("time"), score.alias("score")).agg(
            F.count_if(is_observed()).alias("events"), F.count("*").alias("subjects")
        )
    )
    count_jobs = [
        lambda: _count_comparable_pairs(_aggregate_cells(cells, "time"), []),
        lambda: _count_comparable_pairs(cells, ["score"]),
        lambda: _count_concordant_pairs(cells, cells_per_task),
    ]
    pairs, tied, concordant = run_concurrently(
        subjects.sparkSession, operator.call, count_jobs
    )
    c_index = (concordant + tied / 2) / pairs if pairs else None
    return inline_table(
        subjects.sparkSession,
        [(pairs, concordant, tied, pairs - concordant - tied, c_index)],
        "pairs long, concordant long, tied long, discordant long, concordance double",
    )


def _aggregate_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("subjects").alias("subjects")
    )


def _count_comparable_pairs(cells: DataFrame, keys: list[str]) -> int:
    """Count the within-group pairs of an event and a subject with a later time."""
    cumulative = OrderedGroups.of(cells, keys, ["time"]).running_sums(
        {"so_far": F.col("events")}
    )
    earlier_events = F.col("so_far") - F.col("events")
    return (
        cumulative.rows().agg(F.sum(earlier_events * F.col("subjects"))).first()[0] or 0
    )


def _count_concordant_pairs(cells: DataFrame, cells_per_task: int | None) -> int:
    """Count the pairs of an event and a subject with both a later time and a higher score.

    Cells are range-bucketed by time (``slab``) and by score (``band``). A pair shares a time
    bucket, shares only a score bucket, or shares neither. The first two cases are counted within
    partitions; the third is counted recursively on the much smaller grid of bucket totals.

    Each bucketing breaks ties by the other column, descending. Two cells then sort the same way
    in both only if they differ in both time and score, so a bucket boundary can safely split a
    heavily repeated value.
    """
    num_cells = cells.count()
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    target_size = cells_per_task or min(
        max(num_cells // parallelism, MIN_CELLS_PER_TASK), MAX_CELLS_PER_TASK
    )
    # The grid must be smaller than the input so that the recursion terminates.
    num_buckets = min(math.ceil(num_cells / target_size), math.isqrt(num_cells // 2))
    if num_buckets < 2:
        return _count_concordant_within_partitions(
            cells.withColumn("part", F.lit(0)), 1
        )
    bucketed = assign_range_buckets(
        cells, ["time", F.desc("score")], "slab", num_buckets
    )
    bucketed = assign_range_buckets(
        bucketed, ["score", F.desc("time")], "band", num_buckets
    )
    by_time_bucket = bucketed.withColumn("time", F.col("slab").cast("double"))
    partitioned_cells = bucketed.withColumn("part", F.col("slab")).unionByName(
        by_time_bucket.withColumn("part", num_buckets + F.col("band"))
    )
    grid = _aggregate_cells(
        by_time_bucket, "time", F.col("band").cast("double").alias("score")
    )
    return _count_concordant_within_partitions(
        partitioned_cells, 2 * num_buckets
    ) + _count_concordant_pairs(checkpoint(grid), cells_per_task)


def _count_concordant_within_partitions(cells: DataFrame, num_partitions: int) -> int:
    def count_pairs(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("time", "ascending"), ("score", "descending")])
        ranks = np.unique(partition["score"].to_numpy(), return_inverse=True)[1]
        pairs = _count_increasing_pairs(
            ranks, partition["events"].to_numpy(), partition["subjects"].to_numpy()
        )
        return pa.table({"pairs": [pairs]})

    grouped = (
        cells.drop("slab", "band")
        .repartitionById(num_partitions, "part")
        .groupBy("part")
    )
    return (
        grouped.applyInArrow(count_pairs, "pairs long").agg(F.sum("pairs")).first()[0]
        or 0
    )


def _count_increasing_pairs(
    ranks: np.ndarray, left_weights: np.ndarray, right_weights: np.ndarray
) -> int:
    """Sum ``left_weights[i] * right_weights[j]`` over all ``i < j`` with ``ranks[i] < ranks[j]``.

    Each pair is counted at the most significant bit where its ranks differ. A stable partition on
    each bit keeps rows with the same bit prefix contiguous and in their original order.
    """
    pairs = 0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit) & 1 == 1
        unset_weight = np.where(is_set, 0, left_weights)
        prefix_sums = np.cumsum(unset_weight) - unset_weight
        run_starts = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        run_prefix_sums = prefix_sums - np.maximum.accumulate(
            np.where(run_starts, prefix_sums, 0)
        )
        pairs += int(run_prefix_sums[is_set] @ right_weights[is_set])
        order = np.argsort(is_set, kind="stable")
        ranks = ranks[order]
        left_weights = left_weights[order]
        right_weights = right_weights[order]
    return pairs

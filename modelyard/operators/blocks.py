"""Repeated aggregation over a numeric table, for iterative model fitting.

Rows are cached on the executors as dense matrices. Each pass broadcasts a *measure*, a function
from a matrix to a tuple of sums, and aggregates its results. Rows are never shuffled and only
model-sized sums are collected. Unlike an aggregate with the current parameters as literals, a pass
needs no new code generation, which would dominate the cost of a short iteration.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from modelyard.operators.execution import cached, collect_bounded, small_arrow_batches
from modelyard.operators.matrices import (
    compress_arrays,
    decompressed,
    downcast_integers,
    to_matrix,
)
from modelyard.sources.storage import checkpoint

Sums = tuple
MeasureFn = Callable[[np.ndarray], Sums]
CombineFn = Callable[[Sums, Sums], Sums]
TransformFn = Callable[[np.ndarray], np.ndarray]

GLOBAL_GROUP = 0
MAX_GROUPS = 1_000_000
FAN_IN = 32
MAX_MERGED_BYTES = 256 * 2**20
MAX_FETCHED_BYTES = 4 * 2**20
MIN_TASK_BYTES = 256 * 2**10
MAX_TASK_BYTES = 512 * 2**20

_BLOCK_SCHEMA = "group long, rows long, matrix binary"
_PARTIAL_SUMS_SCHEMA = StructType().add("task", LongType()).add("sums", BinaryType())


def add_sums(left: Sums, right: Sums) -> Sums:
    """Add two results of the same measure element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


@dataclass(frozen=True)
class Blocks:
    """Cached matrices, each holding rows of one group. Created by ``cached_blocks``."""

    table: DataFrame
    rows: int
    tasks: int

    def groups(self) -> list[int]:
        """Return the ids of non-empty groups in ascending order."""
        distinct_groups = collect_bounded(
            self.table.select("group").distinct(), MAX_GROUPS, "groups"
        )
        return sorted(distinct_groups["group"].to_pylist())

    def total(
        self,
        measure: MeasureFn,
        *,
        group: int | None = None,
        combine: CombineFn = add_sums,
    ) -> Sums:
        """Aggregate a measure in one pass over a group or ungrouped table, which must have rows."""
        if group is None:
            return self._gather(self.table, {0: (GLOBAL_GROUP, measure)}, combine)[0]
        blocks = self.table.filter(F.col("group") == group)
        return self._gather(blocks, {0: (group, measure)}, combine)[0]

    def totals(self, requests: Mapping[int, tuple[int, MeasureFn]]) -> dict[int, Sums]:
        """Aggregate multiple ``(group, measure)`` requests, keyed by request id, in one pass."""
        return self._gather(self.table, requests, add_sums)

    def _gather(
        self,
        blocks: DataFrame,
        requests: Mapping[int, tuple[int, MeasureFn]],
        combine: CombineFn,
    ) -> dict[int, Sums]:
        payload = cloudpickle.dumps(dict(requests))
        # Sums, such as a gradient, are about as large as the parameters captured by their measure.
        fan_in = min(FAN_IN, max(2, MAX_MERGED_BYTES // len(payload)))
        max_partials = min(FAN_IN, max(1, MAX_FETCHED_BYTES // len(payload)))
        broadcast_requests = blocks.sparkSession.sparkContext.broadcast(payload)
        try:
            partials = blocks.mapInArrow(
                partial(_measure, broadcast_requests, combine), _PARTIAL_SUMS_SCHEMA
            )
            # Tree-reduce on the executors until few partial sums remain to collect (one if large).
            tasks = self.tasks
            while tasks > max_partials:
                tasks = math.ceil(tasks / fan_in)
                partials = (
                    partials.repartition(tasks, "task")
                    .sortWithinPartitions("task")
                    .mapInArrow(
                        partial(_merge_partial_sums, combine), _PARTIAL_SUMS_SCHEMA
                    )
                )
            with small_arrow_batches(blocks.sparkSession):
                return _accumulate(
                    _deserialize_sums(partials.toArrow().to_batches()), combine
                )
        finally:
            broadcast_requests.destroy()


@contextmanager
def cached_blocks(
    table: DataFrame,
    values: Column | str,
    group: Column | str | None = None,
    *,
    arrange: TransformFn = np.asarray,
) -> Iterator[Blocks]:
    """Cache an array column as matrices, optionally split by a non-null integer ``group``.

    ``arrange`` can reorder the rows of each matrix to suit later passes.
    """
    df = table.select(F.lit(GLOBAL_GROUP) if group is None else group, values)
    df = df.toDF("group", "values")
    if group is not None:
        df = df.sortWithinPartitions("group")
    # Checkpoint to truncate the lineage: passes no longer carry the input's plan, and a lost
    # executor's blocks are reloaded instead of recomputed.
    with small_arrow_batches(table.sparkSession):
        checkpointed = checkpoint(
            df.mapInArrow(partial(_pack_blocks, arrange), _BLOCK_SCHEMA)
        )
    with cached(checkpointed) as packed:
        row_count, total_bytes, partitions = (
            packed.withColumn("partition", F.spark_partition_id())
            .agg(F.sum("rows"), F.sum(F.octet_length("matrix")), F.max("partition") + 1)
            .fillna(0)
            .first()
        )
        cores = table.sparkSession.sparkContext.defaultParallelism
        target_tasks = max(
            min(cores, total_bytes // MIN_TASK_BYTES),
            math.ceil(total_bytes / MAX_TASK_BYTES),
        )
        tasks = max(1, min(partitions, target_tasks))
        yield Blocks(packed.coalesce(tasks), row_count, tasks)


def _pack_blocks(
    arrange: TransformFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        groups, starts = np.unique(batch["group"].to_numpy(), return_index=True)
        matrices = np.split(to_matrix(batch["values"]), starts[1:])
        yield pa.record_batch(
            {
                "group": groups.astype(np.int64),
                "rows": [len(matrix) for matrix in matrices],
                "matrix": [_serialize_matrix(arrange(matrix)) for matrix in matrices],
            }
        )


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    """Downcast integer values and compress the matrix, since every pass transfers these bytes."""
    return compress_arrays(downcast_integers(matrix), "lz4")


def _measure(
    shipped: Broadcast, combine: CombineFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests_by_group = defaultdict(list)
    for request_id, (group, measure) in pickle.loads(shipped.value).items():
        requests_by_group[group].append((request_id, measure))

    def apply_measures() -> Iterator[tuple[int, Sums]]:
        for batch in batches:
            for group, packed in zip(batch["group"].to_pylist(), batch["matrix"]):
                if group in requests_by_group:
                    matrix = decompressed(packed, "lz4")
                    yield from (
                        (request_id, measure(matrix))
                        for request_id, measure in requests_by_group[group]
                    )

    yield _serialize_sums(_accumulate(apply_measures(), combine))


def _merge_partial_sums(
    combine: CombineFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _serialize_sums(_accumulate(_deserialize_sums(batches), combine))


def _accumulate(
    results: Iterator[tuple[int, Sums]], combine: CombineFn
) -> dict[int, Sums]:
    totals: dict[int, Sums] = {}
    for request_id, sums in results:
        totals[request_id] = (
            combine(totals[request_id], sums) if request_id in totals else sums
        )
    return totals


def _serialize_sums(totals: dict[int, Sums]) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    return pa.record_batch(
        {"task": [partition_id], "sums": [pickle.dumps(totals, protocol=5)]}
    )


def _deserialize_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Sums]]:
    for batch in batches:
        for packed in batch["sums"]:
            yield from pickle.loads(packed.as_buffer()).items()

"""Run iterative model fits individually, in shared passes over the data, or per group.

A fit is a generator that yields a measure (an aggregation function), receives the resulting sums
over its rows, and returns its result on convergence. It is independent of data partitioning, so
the same code can fit a whole table across executors or a small group within a single task.
"""

from collections.abc import Callable, Generator, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.blocks import (
    GLOBAL_GROUP,
    Blocks,
    MeasureFn,
    Sums,
    cached_blocks,
)
from modelyard.operators.execution import join_lookup
from modelyard.operators.matrices import to_matrix
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import arrow_schema, arrow_table, inline_table

Result = TypeVar("Result")
Fit = Generator[MeasureFn, Sums, Result]

MAX_ROWS_PER_TASK = 500_000
MAX_GROUPS_PER_TASK = 32
LARGE_GROUPS_AT_ONCE = 20_000


def run_fit_loop(fit: Fit[Result], total: Callable[[MeasureFn], Sums]) -> Result:
    """Run a fit to completion, evaluating each measure it yields with ``total``."""
    sums = None
    while True:
        try:
            measure_fn = fit.send(sums)
        except StopIteration as stop:
            return stop.value
        sums = total(measure_fn)


def run_fit(blocks: Blocks, fit: Fit[Result], group: int | None = None) -> Result:
    """Run a fit on one group's cached blocks, or on all blocks if they are ungrouped."""
    return run_fit_loop(fit, lambda measure_fn: blocks.total(measure_fn, group=group))


def run_fits(
    blocks: Blocks, fits: Sequence[Fit[Result]], groups: Sequence[int] | None = None
) -> list[Result]:
    """Run fits in lockstep, so together they need only as many data passes as the slowest one."""
    groups = [GLOBAL_GROUP] * len(fits) if groups is None else groups
    results: dict[int, Result] = {}
    sums_by_fit: dict[int, Sums | None] = dict.fromkeys(range(len(fits)))
    while sums_by_fit:
        requests = {}
        for index, sums in sums_by_fit.items():
            try:
                requests[index] = (groups[index], fits[index].send(sums))
            except StopIteration as stop:
                results[index] = stop.value
        sums_by_fit = blocks.totals(requests) if requests else {}
    return [results[index] for index in range(len(fits))]


def fit_per_group(
    table: DataFrame,
    key: str,
    values: Column,
    fit_factory: Callable[[], Fit[Sequence[tuple]]],
    result_schema: str,
    *,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Run a fit on the ``values`` of each non-null integer ``key`` and return the result rows.

    Groups of at most ``max_rows_per_task`` rows are shuffled once and fitted within a single task.
    Larger groups stay distributed across partitions and are fitted in shared passes.
    ``result_schema`` is the DDL schema of the rows a fit returns; the key column is prepended.
    """
    spark = table.sparkSession
    schema = f"{key} long, {result_schema}"
    output_arrow_schema = arrow_schema(schema)
    rows = table.select(F.col(key).cast("long"), values.alias("values")).dropna(
        subset=key
    )
    large_group_keys = checkpoint(
        rows.groupBy(key).count().filter(F.col("count") > max_rows_per_task).select(key)
    )

    def fit_small_group(group: pa.Table) -> pa.Table:
        matrix = to_matrix(group["values"])
        result = run_fit_loop(fit_factory(), lambda measure_fn: measure_fn(matrix))
        return arrow_table(
            [(group[key][0].as_py(), *row) for row in result], output_arrow_schema
        )

    def fit_large_groups(keys: list[int]) -> DataFrame:
        keys_df = inline_table(spark, zip(keys), f"{key} long")
        group_rows = rows.join(F.broadcast(keys_df), key)
        if len(keys) > MAX_GROUPS_PER_TASK:
            # Range-partition by key, or every task would hold a few rows from every group.
            group_rows = group_rows.withColumn(
                "origin", F.spark_partition_id()
            ).repartitionByRange(key, "origin")
        with cached_blocks(group_rows, "values", key) as blocks:
            results = run_fits(blocks, [fit_factory() for _ in keys], keys)
        output_rows = [
            (group, *row) for group, result in zip(keys, results) for row in result
        ]
        return checkpoint(inline_table(spark, output_rows, schema))

    small_group_rows = join_lookup(
        rows, large_group_keys, key, "left_anti", salt_by="values"
    )
    return reduce(
        DataFrame.unionByName,
        map(fit_large_groups, _key_batches(large_group_keys)),
        small_group_rows.groupBy(key).applyInArrow(fit_small_group, schema),
    )


def _key_batches(keys_df: DataFrame) -> Iterator[list[int]]:
    key_iter = (row[0] for row in keys_df.toLocalIterator())
    while batch := list(islice(key_iter, LARGE_GROUPS_AT_ONCE)):
        yield batch

"""Running sums that scale to large or skewed groups.

A window partitioned by a key processes all rows for that key in one task. To avoid this, rows are
range-partitioned into buckets of similar size, so a group may span several buckets. Running sums
are computed within each bucket and offset by the group's totals from preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.execution import partition_count
from modelyard.sources.storage import checkpoint

_SLICE_COLUMN = "_slice"


def assign_range_buckets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket_col: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``bucket_col``, which numbers similarly sized range partitions in ``order_by`` order.

    Spark picks range boundaries by sampling, so the result is checkpointed to keep them consistent
    across all consumers and retries. If ``num_buckets`` is None, the session's shuffle settings
    determine the number of buckets.
    """
    partitioned_df = df.repartitionByRange(
        *([] if num_buckets is None else [num_buckets]), *order_by
    )
    return checkpoint(partitioned_df.withColumn(bucket_col, F.spark_partition_id()))


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame ordered within groups. ``order`` must uniquely identify each row in a group."""

    sliced: DataFrame
    slices: int
    keys: Sequence[str]
    order: Sequence[str]
    placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Order rows ascending within the groups defined by ``keys``. Null is a valid key."""
        bucketed_df = assign_range_buckets(df, [*keys, *order_by], _SLICE_COLUMN)
        return cls(bucketed_df, max(partition_count(bucketed_df), 1), keys, order_by)

    def running_sums(
        self, exprs: Mapping[str, Column], *, reverse: bool = False
    ) -> OrderedGroups:
        """Add an inclusive, per-group running sum column for each named non-null expression.

        With ``reverse``, sum from the current row to the last row of the group.
        """
        direction = F.desc if reverse else F.asc
        offset_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only one group can span a given bucket boundary, so this has at most one row per bucket.
        offsets = (
            self.sliced.groupBy(_SLICE_COLUMN, *self.keys)
            .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
            .select(
                F.struct(_SLICE_COLUMN, *self.keys).alias("_place"),
                *[
                    F.sum(name).over(offset_window).alias(f"_before_{name}")
                    for name in exprs
                ],
            )
            .dropna()
        )
        running_window = (
            Window.partitionBy(_SLICE_COLUMN, *self.keys)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        # Hash partitioning on the bucket ID would give some tasks several buckets and others none.
        df = (
            self.sliced
            if self.placed
            else self.sliced.repartitionById(self.slices, _SLICE_COLUMN)
        )
        result_df = (
            df.withColumns(
                {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
            )
            .join(
                F.broadcast(offsets),
                F.struct(_SLICE_COLUMN, *self.keys) == F.col("_place"),
                "left",
            )
            .withColumns(
                {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in exprs}
            )
            .drop(*offsets.columns)
        )
        return replace(self, sliced=result_df, placed=True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with its running sums, without the internal bucket column."""
        return self.sliced.drop(_SLICE_COLUMN)

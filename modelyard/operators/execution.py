"""Helpers that keep caching, collecting, broadcasting and parallelism within known bounds."""

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import TooLargeError
from modelyard.sources.storage import scratch_folder

MAX_BROADCAST_BYTES = 64 * 2**20
JOIN_SALT_BUCKETS = 16
MAX_CONCURRENT_JOBS = 8
STORED_ROW_GROUP_BYTES = 4 * 2**20
SMALL_BATCH_BYTES = 16 * 2**20
WIDE_SCAN_ROWS = 200

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCAN_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_settings_lock = threading.Lock()
_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, unless the caller had already cached it."""
    storage_level = table.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def stored(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame to temporary Parquet files that are deleted on exit.

    Use this for vector data, since Spark's cache does not compress arrays.
    """
    spark = table.sparkSession
    with scratch_folder(spark) as temp_dir:
        path = (temp_dir / "rows").path
        table.write.option("parquet.block.size", STORED_ROW_GROUP_BYTES).parquet(path)
        yield spark.read.schema(table.schema).parquet(path)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size in bytes, as Spark's row limit assumes narrow rows."""
    return _override_setting(spark, _BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)


def small_parquet_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the Parquet reader batch size so that hundreds of columns fit in cache."""
    return _override_setting(spark, _SCAN_ROWS_SETTING, WIDE_SCAN_ROWS)


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a session config.

    Overrides may overlap across threads; the last one to exit restores the original value.
    """
    with _settings_lock:
        saved_values = _previous_settings.setdefault((spark, setting), [])
        saved_values.append(spark.conf.get(setting, None))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := saved_values.pop()) is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous_value)
            if not saved_values:
                del _previous_settings[spark, setting]


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a shuffle-free plan without triggering a job."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few input splits to use all cores. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * partition_count(df) <= parallelism
        else df
    )


def collect_bounded(table: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver, raising if it has more than ``max_rows`` rows."""
    rows = table.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return rows


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast by measuring its size as JSON."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, *, salt_by: str
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    The lookup is measured first and broadcast if it is small, which avoids shuffling ``rows``.
    Otherwise the key is salted with a hash of ``salt_by`` to spread hot keys across tasks, and
    adaptive query execution splits any partitions that are still skewed.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(JOIN_SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]

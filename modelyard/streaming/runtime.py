"""Read tables as streams, run streaming queries and publish their results exactly once.

A job stores its checkpoint and output tables in one folder. Micro-batch output is keyed by batch
ID and is never written twice, so writes are idempotent when Spark replays a batch after a
restart.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelyard.sources.storage import Folder, NumberedTables
from modelyard.sources.tables import table_path

SCHEMAS = {
    "digit_lines": "line_id long, file_name string, line_no int, line string",
    "point_lines": "line_id long, source_id long, line string",
    "point_readings": "point_id long, source_id long, x double, y double, seen_at timestamp",
    "score_log": (
        "score_id long, model_id long, image_id long, label int, prediction double, "
        "probability array<double>, scored_at timestamp"
    ),
    "lifetime_updates": (
        "update_id long, subject_id long, cohort_id long, label double, censor double, "
        "features array<double>, reported_at timestamp"
    ),
}

BATCHES_PER_SNAPSHOT = 100

# State grows with key cardinality, so keep it on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes all available files and stops. With an ``interval`` such as
    '1 minute' it keeps running on a processing-time trigger.

    Batch size is limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``; with
    neither, a batch reads the entire backlog. The limits bound the work per batch without affecting
    counts, but they do affect jobs that decay their state once per batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 16 * 2**30


AVAILABLE_NOW = Pace()


def read_stream(spark: SparkSession, data_dir: str, name: str, pace: Pace) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if pace.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    elif pace.bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", pace.bytes_per_batch)
    # Process files regardless of their modification time.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, name))
    return reader.parquet(escaped_path.removesuffix("parquet") + "{parquet}")


def batch_tables(out: Folder, name: str) -> NumberedTables:
    """Return the output table ``name``, partitioned by micro-batch ID."""
    return NumberedTables(out / name, "batch_no")


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch and its ID."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", checkpoint.path).start()


def start_append_query(
    stream_df: DataFrame, out: Folder, name: str, pace: Pace
) -> StreamingQuery:
    """Start a query that appends a stream's rows to the table ``name``."""
    table = batch_tables(out, name)
    checkpoint = out / "checkpoints" / name
    return start(
        stream_df, lambda batch, number: table.publish(number, batch), checkpoint, pace
    )


def start_complete_query(
    aggregate_df: DataFrame, out: Folder, name: str, pace: Pace
) -> StreamingQuery:
    """Start a complete-mode query that writes an aggregate as a new version of ``name`` per batch.

    Intended for low-cardinality keys. If the key count grows with the data, use ``RunningTotals``.
    """
    publish = partial(_publish_or_drain, batch_tables(out, name))
    return start(aggregate_df, publish, out / "checkpoints" / name, pace, "complete")


@dataclass(frozen=True)
class RunningTotals:
    """Running totals per key, stored under ``name`` as per-batch deltas.

    Every ``batches_per_snapshot`` batches, the totals are written to ``<name>_snapshots``. Readers
    only need the latest snapshot and the deltas after it; anything older may be expired.
    """

    out: Folder
    name: str
    keys: tuple[str, ...]
    schema: str
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def add(self, deltas_df: DataFrame, number: int) -> None:
        """Publish one batch's sums per key. ``deltas_df`` must have the columns in ``schema``."""
        _publish_or_drain(
            batch_tables(self.out, self.name), self._summed(deltas_df), number
        )
        if (number + 1) % self.batches_per_snapshot == 0:
            self._snapshots().publish(number, self.read())

    def read(self) -> DataFrame:
        """Return the totals across all published batches."""
        deltas = batch_tables(self.out, self.name)
        snapshot_id = self._snapshots().last()
        partitions = [] if snapshot_id is None else [self._snapshots().at(snapshot_id)]
        partitions += [
            deltas.at(number)
            for number in deltas.numbers()
            if snapshot_id is None or number > snapshot_id
        ]
        reader = self.out.spark.read.schema(self.schema)
        return self._summed(
            reader.parquet(*(partition.path for partition in partitions))
        )

    def _snapshots(self) -> NumberedTables:
        return batch_tables(self.out, f"{self.name}_snapshots")

    def _summed(self, df: DataFrame) -> DataFrame:
        value_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name not in self.keys
        ]
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in value_fields
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def read_latest_version(out: Folder, name: str, schema: StructType | str) -> DataFrame:
    """Read the latest version of a table, or return an empty DataFrame before the first batch."""
    versions = batch_tables(out, name)
    latest_version = versions.last()
    return (
        out.spark.createDataFrame([], schema)
        if latest_version is None
        else versions.read(latest_version)
    )


def read_appended(out: Folder, name: str, schema: str) -> DataFrame:
    """Read all batches published under ``name``, conformed to ``schema``."""
    batches = batch_tables(out, name)
    if batches.last() is None:
        return out.spark.createDataFrame([], schema)
    return batches.read_all().to(StructType.fromDDL(schema))


def _publish_or_drain(tables: NumberedTables, batch: DataFrame, number: int) -> None:
    if tables.at(number).exists():
        # A replayed batch must still be consumed so that stateful operators commit their state.
        batch.write.format("noop").mode("append").save()
    else:
        tables.publish(number, batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults, since a query copies its config at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""Atomic, idempotent table writes to shared storage.

A table is written to a hidden staging path and then renamed, and existing tables are skipped.
A restarted job therefore keeps its completed outputs and recomputes the rest. Nothing here
overwrites data, and the only deletion is ``scratch_folder`` removing its own folder. Like
Spark's streaming checkpoints, this requires a file system with atomic rename.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system().exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        return [entry.getPath().getName() for entry in entries]

    def read(self, name: str) -> DataFrame:
        """Read the table published under ``name``."""
        return self.spark.read.parquet((self / name).path)

    @contextmanager
    def staged(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and rename it to this path if the block succeeds."""
        parent = Folder(self.spark, self._hadoop_path().getParent().toString() or ".")
        staging = parent / f"_attempt-{uuid.uuid4().hex}"
        yield staging
        if self.exists():
            raise FileExistsError(f"{self.path} was written by another job")
        if not self._file_system().rename(staging._hadoop_path(), self._hadoop_path()):
            raise OSError(f"could not rename {staging.path} to {self.path}")

    def publish(self, name: str, table: DataFrame | pa.Table) -> None:
        """Write ``table`` as Parquet under ``name``, unless it already exists.

        An Arrow table, such as a fitted model, is written from the driver without a Spark job.
        """
        target = self / name
        if target.exists():
            return
        with target.staged() as staging:
            if isinstance(table, DataFrame):
                table.write.parquet(staging.path)
            else:
                buffer = io.BytesIO()
                pq.write_table(table, buffer)
                (staging / "part-00000.parquet")._create(buffer.getvalue())

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame and read it back to avoid recomputing its plan."""
        self.publish(name, df)
        return self.spark.read.schema(df.schema).parquet((self / name).path)

    def _create(self, content: bytes) -> None:
        with closing(self._file_system().create(self._hadoop_path(), False)) as file:
            for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
                file.write(content[offset : offset + _WRITE_CHUNK_BYTES])

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class NumberedTables:
    """A folder of ``<column>=<number>`` partitions, one per micro-batch or state version.

    Spark reads the folder as a single table partitioned by ``column``.
    """

    folder: Folder
    column: str

    def numbers(self) -> list[int]:
        """Return the published partition numbers in ascending order."""
        prefix = f"{self.column}="
        partition_names = (
            name for name in self.folder.names() if name.startswith(prefix)
        )
        return sorted(int(name.removeprefix(prefix)) for name in partition_names)

    def last(self) -> int | None:
        """Return the highest published partition number, or None if there are no partitions."""
        return max(self.numbers(), default=None)

    def at(self, number: int) -> Folder:
        """Return the folder for the given partition."""
        return self.folder / f"{self.column}={number}"

    def publish(self, number: int, table: DataFrame | pa.Table) -> None:
        """Write ``table`` as the given partition, unless it already exists."""
        self.folder.publish(f"{self.column}={number}", table)

    def read(self, number: int) -> DataFrame:
        """Read the given partition."""
        return self.folder.read(f"{self.column}={number}")

    def read_all(self) -> DataFrame:
        """Read all published partitions. At least one must exist."""
        return self.folder.spark.read.parquet(self.folder.path)


def shared_root(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="modelyard-"))
    return Folder(spark, sc.getCheckpointDir())


def output_folder(spark: SparkSession, out_dir: str | None = None) -> Folder:
    """Return the folder for ``out_dir``, defaulting to a unique path on shared storage."""
    if out_dir is not None:
        return Folder(spark, str(out_dir))
    return shared_root(spark) / f"output-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = shared_root(spark) / f"scratch-{uuid.uuid4().hex}"
    folder._file_system().mkdirs(folder._hadoop_path())
    try:
        yield folder
    finally:
        folder._file_system().delete(folder._hadoop_path(), True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()

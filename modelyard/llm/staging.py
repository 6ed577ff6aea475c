"""Materialize intermediate tables on shared storage so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame

from modelyard.sources.storage import Folder, shared_root

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes each, so the writer must check page size from row 1 rather than row 100.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def stage(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that its plan runs only once.

    Writes under ``folder`` if given, otherwise under ``spark.checkpoint.dir``. Unlike a checkpoint,
    the output is compressed and supports column pruning.
    """
    spark = df.sparkSession
    target = (folder or shared_root(spark)) / f"table-{uuid.uuid4().hex}"
    write_table(df, target)
    return spark.read.schema(df.schema).parquet(target.path)


def write_table(df: DataFrame, target: Folder) -> None:
    """Write a DataFrame with potentially very large rows to Parquet. ``target`` must not exist.

    Spark cleans up the upstream shuffle files as soon as the write finishes, so a multi-step job
    only needs enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(target.path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

"""Helpers for input tables stored at ``<data_dir>/<name>.parquet``, as a file or a folder."""

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.errors import SchemaError


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``SchemaError`` if any required column is missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"the table lacks the columns {', '.join(missing)}")


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema such as 'id long, name string' to Arrow. Requires a Spark session."""
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows whose values are in schema order."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def small_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build a small Arrow table, such as counts or fitted parameters, using a DDL schema."""
    return arrow_table(rows, arrow_schema(schema))


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a typed DataFrame from a few literal rows, such as fitted parameters or query points.

    The rows are passed as Arrow and embedded in the plan, so reading them starts no Python task.
    """
    return spark.createDataFrame(small_table(rows, schema))

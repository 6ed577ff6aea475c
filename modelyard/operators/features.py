"""Assemble the columns of a wide table into a single feature column.

Operators exchange features as a plain array column named ``features``, because Spark can plan,
shuffle and serialize one array much faster than hundreds of columns. ``as_vector`` converts it to
the vector type that ``pyspark.ml`` expects.
"""

from collections.abc import Collection, Sequence

from pyspark.ml.feature import Binarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import SchemaError


def feature_columns(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """List columns not in ``exclude``, in schema order. Labels are excluded by name, not index."""
    return [name for name in df.columns if name not in exclude]


def assemble_features(
    df: DataFrame, columns: Sequence[str], element_type: str = "double"
) -> DataFrame:
    """Replace the given columns with a ``features`` array. Non-numeric values become null."""
    if not columns:
        raise SchemaError("the table has no feature columns")
    typed_cols = {name for name, dtype in df.dtypes if dtype == element_type}
    elements_sql = ", ".join(
        (
            _quote_identifier(name)
            if name in typed_cols
            else f"try_cast({_quote_identifier(name)} AS {element_type})"
        )
        for name in columns
    )
    passthrough_cols = map(_quote_identifier, feature_columns(df, set(columns)))
    return df.selectExpr(*passthrough_cols, f"array({elements_sql}) AS features")


def expand_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``features`` with one column per array element."""
    fields_sql = ", ".join(
        f"features[{index}] AS {_quote_identifier(name)}"
        for index, name in enumerate(columns)
    )
    passthrough_cols = map(_quote_identifier, feature_columns(df, {"features"}))
    return df.withColumn("features", F.expr(f"struct({fields_sql})")).select(
        *passthrough_cols, "features.*"
    )


def as_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Convert an array column without nulls to a ``pyspark.ml`` vector column."""
    return df.withColumn(column, array_to_vector(column))


def as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Convert a ``pyspark.ml`` vector column to an array. Array columns are left unchanged."""
    if not isinstance(df.schema[column].dataType, VectorUDT):
        return df
    return df.withColumn(column, F.when(F.isnotnull(column), vector_to_array(column)))


def binarize(
    df: DataFrame, threshold: float, output_col: str = "binarized"
) -> DataFrame:
    """Add a vector that is 1 where ``features`` is strictly above the threshold and 0 otherwise."""
    return Binarizer(
        threshold=threshold, inputCol="features", outputCol=output_col
    ).transform(df)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

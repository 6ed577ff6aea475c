"""Raw text lines: parsing them into vectors and inferring the schema of the files they form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import all_finite
from modelyard.functions.text import (
    DECIMAL_PATTERN,
    FIELD_TYPES,
    all_fields_match,
    field_count,
    narrowest_type,
    split_fields,
    normalize_digit_runs,
)
from modelyard.operators.execution import join_lookup
from modelyard.sources.storage import checkpoint


def parse_vectors(
    lines: DataFrame,
    *,
    dimension: int | None = None,
    separator: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Add the numbers of each ``line`` as ``features``, and a ``status``.

    Trailing separators are dropped, and spaces and tabs around a number are allowed. A line with
    anything but finite decimal numbers is 'unparsable' and has no features; one with another count
    than ``dimension`` is 'wrong_dimension'; the others are 'ok'. With ``strict``, a line that is
    not 'ok' fails whichever action reads it.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, got {separator!r}")
    body = F.rtrim("line", F.lit(separator))
    numeric = all_fields_match(body, rf"[ \t]*{DECIMAL_PATTERN}[ \t]*", separator)
    numbers = F.when(numeric, split_fields(body, separator).try_cast("array<double>"))
    status = F.when(F.isnull("features"), "unparsable")
    if dimension is not None:
        status = status.when(F.array_size("features") != dimension, "wrong_dimension")
    parsed = (
        lines.withColumn("features", numbers)
        .withColumn("features", F.when(all_finite("features"), F.col("features")))
        .withColumn("status", status.otherwise("ok"))
    )
    return parsed.filter(_assert_status_ok()) if strict else parsed


def _assert_status_ok() -> Column:
    message = F.format_string("%s line: %s", "status", "line")
    return F.when(F.col("status") == "ok", True).otherwise(F.raise_error(message))


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Name each file's columns from its header and type them from all its data lines.

    The header is a file's first non-null line. Data lines are those with as many fields that do
    not repeat it. Most lines of a file differ only in their digits, so they are first counted by
    shape where they are read, and only the distinct shapes are shuffled and cut into fields.
    """
    lines = lines.dropna(subset="line")
    first_line = F.min_by("line", F.struct("line_no", "line_id"))
    headers = checkpoint(lines.groupBy("file_name").agg(first_line.alias("header")))
    shapes = (
        join_lookup(lines, headers, "file_name", "inner", salt_by="line_id")
        .filter(
            (F.col("line") != F.col("header"))
            & (field_count("line") == field_count("header"))
        )
        .groupBy("file_name", normalize_digit_runs("line").alias("shape"))
        .agg(F.count("*").alias("lines"))
    )
    seen = (
        shapes.select(
            "*", F.posexplode(split_fields("shape")).alias("field_no", "value")
        )
        .withColumn("type_no", narrowest_type(F.trim("value")))
        .groupBy("file_name", "field_no")
        .agg(
            F.max("type_no").alias("type_no"),
            F.sum(F.when(F.isnotnull("type_no"), F.col("lines"))).alias("present"),
            F.sum(F.when(F.isnull("type_no"), F.col("lines"))).alias("missing"),
        )
    )
    type_name = F.coalesce(F.get(F.lit(list(FIELD_TYPES)), "type_no"), F.lit("string"))
    return (
        headers.select(
            "file_name", F.posexplode(split_fields("header")).alias("field_no", "name")
        )
        .join(seen, ["file_name", "field_no"], "left")
        .select(
            "file_name",
            "field_no",
            F.trim("name").alias("column_name"),
            type_name.alias("inferred_type"),
            F.zeroifnull("present").alias("present"),
            F.zeroifnull("missing").alias("missing"),
        )
    )

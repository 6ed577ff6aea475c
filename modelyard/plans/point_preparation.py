"""Jobs that parse and validate lines of comma-separated numbers for clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.execution import cached, ensure_parallelism
from modelyard.operators.lines import parse_vectors
from modelyard.sources.storage import output_folder
from modelyard.sources.tables import read_table


def point_lines_parse(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    out_dir: str | None = None
) -> DataFrame:
    """Parse text lines into vectors of any dimension and explode them to one row per value.

    Writes ``vectors`` and ``quarantine``. With ``strict``, an invalid line fails the job instead.
    """
    output = output_folder(spark, out_dir)
    lines = ensure_parallelism(read_table(spark, data_dir, "point_lines"), "line_id")
    is_valid = F.col("status") == "ok"
    with cached(parse_vectors(lines, strict=strict)) as parsed:
        output.publish("quarantine", parsed.filter(~is_valid).drop("features"))
        vectors = output.deliver(
            "vectors", parsed.filter(is_valid).drop("line", "status")
        )
    return vectors.withColumn("dimension", F.array_size("features")).select(
        "line_id", F.posexplode("features").alias("value_no", "value"), "dimension"
    )


def point_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's valid 2D points and its invalid lines by failure reason."""
    parsed = parse_vectors(read_table(spark, data_dir, "point_lines"), dimension=2)
    status = F.col("status")
    return parsed.groupBy("source_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(status == "ok").alias("points"),
        F.count_if(status == "wrong_dimension").alias("wrong_dimension"),
        F.count_if(status == "unparsable").alias("unparsable"),
        F.max(F.array_size("features")).alias("max_dimension"),
        F.min(F.when(status != "ok", F.col("line_id"))).alias("first_bad_line_id"),
    )

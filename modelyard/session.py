"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Batches that fit in the CPU cache speed up row assembly for tables with hundreds of columns.
DEFAULTS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}

# Makes Spark delete checkpoints that are no longer referenced. Only read at startup.
CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"


def get_session(app_name: str, conf: SparkConf | None = None) -> SparkSession:
    """Get or create a session, applying ``DEFAULTS`` for options not set by ``spark-submit``."""
    conf = (conf or SparkConf()).setIfMissing(CLEAN_CHECKPOINTS_SETTING, "true")
    spark = SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
    for name, value in DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark

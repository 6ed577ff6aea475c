"""Tests for atomic table writes, overwrite protection and file round trips."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from modelyard.operators.features import as_vector
from modelyard.sources.storage import Folder, NumberedTables, output_folder, shared_root
from modelyard.sources.tables import inline_table, read_table
from tests.comparing import assert_same_rows


def test_published_table_is_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("numbers", spark.range(3))
    assert folder.deliver("numbers", spark.range(100)).count() == 3


def test_failed_write_leaves_no_table_and_retry_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        folder.publish("numbers", failing_df)
    assert not (folder / "numbers").exists()
    assert folder.deliver("numbers", spark.range(100)).count() == 100


def test_concurrently_published_table_is_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), (folder / "numbers").staged() as staging_dir:
        spark.range(1).write.parquet(staging_dir.path)
        folder.publish("numbers", spark.range(5))
    assert folder.read("numbers").count() == 5


def test_numbered_tables_sort_numerically_and_ignore_uncommitted_writes(
    spark, tmp_path
):
    tables = NumberedTables(Folder(spark, str(tmp_path / "with space")), "step")
    assert tables.last() is None
    for step in (10, -3, 9):
        tables.publish(step, pa.table({"value": [2 * step]}))
    with pytest.raises(InterruptedError), tables.at(11).staged() as staging_dir:
        spark.range(1).toDF("value").write.parquet(staging_dir.path)
        raise InterruptedError
    assert tables.numbers() == [-3, 9, 10]
    assert_same_rows(tables.read_all().collect(), [(20, 10), (-6, -3), (18, 9)])


def test_default_output_is_unique_and_under_checkpoint_dir(spark):
    first = output_folder(spark)
    second = output_folder(spark)
    assert first.path != second.path
    assert first.path.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_inline_table_features_convert_to_vector(spark):
    array_df = inline_table(
        spark, [(1.5, [0.5, -2.0])], "label double, features array<double>"
    )
    vector_df = as_vector(array_df)
    assert tuple(vector_df.first()) == (1.5, Vectors.dense(0.5, -2.0))

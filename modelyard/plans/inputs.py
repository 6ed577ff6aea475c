"""Shared readers that load and clean the input tables."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.centers import distinct_points
from modelyard.operators.execution import (
    small_arrow_batches,
    ensure_parallelism,
    stored,
    small_parquet_batches,
)
from modelyard.operators.features import feature_columns
from modelyard.operators.images import METADATA_COLUMNS, has_digit_label, pack_images
from modelyard.operators.lifetimes import filter_valid_rows
from modelyard.operators.matrices import pack_complete_rows
from modelyard.sources.tables import read_table


def read_all_images(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a digit table with its pixels in a ``features`` array, which may contain nulls."""
    return ensure_parallelism(
        pack_images(read_table(spark, data_dir, name)), "image_id"
    )


def read_complete_images(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the images with no null pixels from a digit table."""
    return ensure_parallelism(_scan_complete_images(spark, data_dir, name), "image_id")


def read_labelled_images(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the complete images with a non-null label, including non-digit labels."""
    return read_complete_images(spark, data_dir, name).dropna(subset="label")


@contextmanager
def stored_digit_images(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DataFrame]:
    """Yield the complete images with a digit label, materialized for reuse within the context."""
    with stored(
        _scan_complete_images(spark, data_dir, name).filter(has_digit_label())
    ) as images:
        yield ensure_parallelism(images, "image_id")


@contextmanager
def packed_labelled_images(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DataFrame]:
    """Yield the same rows as ``read_labelled_images``, with packed ``features``.

    The result is materialized within the context because tree models scan it repeatedly.
    """
    images = read_all_images(spark, data_dir, name).select(
        "image_id", "label", "features"
    )
    with ExitStack() as stack:
        with small_parquet_batches(spark), small_arrow_batches(spark):
            packed = stack.enter_context(
                stored(pack_complete_rows(images).dropna(subset="label"))
            )
        yield packed


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the point readings with finite coordinates."""
    return distinct_points(read_table(spark, data_dir, "point_readings"))


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survival records that are valid for model fitting."""
    return filter_valid_rows(read_table(spark, data_dir, "lifetimes"))


def _scan_complete_images(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wide_df = read_table(spark, data_dir, name)
    return pack_images(
        wide_df.dropna(subset=feature_columns(wide_df, METADATA_COLUMNS))
    )

"""Parse 28x28 greyscale images of handwritten digits from wide tables or raw CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import all_finite
from modelyard.functions.text import (
    BYTE_VALUE_PATTERN,
    DECIMAL_PATTERN,
    field_count,
    fields_after_first_match,
    full_match,
    split_fields,
)
from modelyard.operators.features import assemble_features, feature_columns

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
PIXEL_COLUMNS = tuple(f"p{pixel}" for pixel in range(NUM_PIXELS))
METADATA_COLUMNS = ("image_id", "writer_id", "scanned_at", "label")
DIGITS = tuple("0123456789")

# Midpoint between background (0) and foreground (255) intensity.
BINARIZE_THRESHOLD = 127.5


def pack_images(
    wide_df: DataFrame, pixel_cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace the pixel columns (by default, all non-metadata columns) with ``features``."""
    pixel_cols = pixel_cols or feature_columns(wide_df, METADATA_COLUMNS)
    dtypes = dict(wide_df.dtypes)
    all_integers = all(
        dtypes[name] in ("tinyint", "smallint", "int") for name in pixel_cols
    )
    return assemble_features(wide_df, pixel_cols, "int" if all_integers else "double")


def has_digit_label() -> Column:
    """Check whether ``label`` is a digit from 0 to 9."""
    return F.col("label").cast("string").isin(*DIGITS)


def parse_labelled_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each CSV ``line``, plus ``label`` and ``features`` if 'ok'.

    The first field must be empty or a single digit. An invalid line gets the first matching
    status: 'blank', 'header', 'field_count', 'bad_label' or 'bad_pixel'.
    """
    first_field = F.trim(F.substring_index("line", ",", 1))
    status = (
        F.when(_is_blank(), "blank")
        .when(first_field == "label", "header")
        .when(_has_wrong_width(), "field_count")
        .when(~full_match(first_field, "[0-9]?"), "bad_label")
        .when(_has_bad_pixel(), "bad_pixel")
        .otherwise("ok")
    )
    label = F.when(F.col("status") == "ok", first_field.try_cast("int"))
    return lines_df.withColumn("status", status).withColumns(
        {"label": label, "features": _parse_pixels()}
    )


def parse_unlabelled_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``features`` to CSV lines for scoring, ignoring the first field."""
    status = (
        F.when(_is_blank(), "blank")
        .when(_has_wrong_width(), "field_count")
        .when(_has_bad_pixel(), "bad_pixel")
        .otherwise("ok")
    )
    return lines_df.withColumn("status", status).withColumn("features", _parse_pixels())


def parse_text_labelled_lines(
    lines_df: DataFrame, num_features: int = NUM_PIXELS
) -> DataFrame:
    """Parse CSV lines into a string ``label`` and numeric ``features``.

    A valid line has a non-empty label followed by ``num_features`` finite decimals. Invalid lines
    get null ``features``.
    """
    label = F.trim(F.substring_index("line", ",", 1))
    is_numeric = fields_after_first_match(F.col("line"), f" *+{DECIMAL_PATTERN} *+")
    is_valid = (field_count("line") == 1 + num_features) & (label != "") & is_numeric
    values = F.slice(split_fields("line"), 2, num_features).cast("array<double>")
    parsed_df = lines_df.withColumns(
        {"label": label, "features": F.when(is_valid, values)}
    )
    return parsed_df.withColumn(
        "features", F.when(all_finite("features"), F.col("features"))
    )


def _is_blank() -> Column:
    return F.isnull("line") | (F.trim("line") == "")


def _has_wrong_width() -> Column:
    return field_count("line") != 1 + NUM_PIXELS


def _has_bad_pixel() -> Column:
    return ~fields_after_first_match(F.col("line"), f" *+{BYTE_VALUE_PATTERN} *+")


def _parse_pixels() -> Column:
    fields = F.slice(split_fields("line"), 2, NUM_PIXELS)
    return F.when(F.col("status") == "ok", fields.cast("array<int>"))

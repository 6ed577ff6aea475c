"""Digit image preprocessing: ingestion, sampling, features, label encoding and profiling."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import all_present, percent
from modelyard.functions.sampling import uniform_from_key, in_sample
from modelyard.operators.execution import cached, ensure_parallelism, stored
from modelyard.operators.features import as_vector, binarize, expand_features
from modelyard.operators.images import (
    BINARIZE_THRESHOLD,
    PIXEL_COLUMNS,
    pack_images,
    parse_labelled_lines,
)
from modelyard.operators.labels import encode_labels, fit_label_dictionary
from modelyard.operators.lines import infer_csv_schemas
from modelyard.operators.pixel_statistics import (
    best_splits,
    profile_by_label,
    quantile_edges,
)
from modelyard.plans.inputs import (
    read_all_images,
    read_complete_images,
    read_labelled_images,
)
from modelyard.sources.storage import checkpoint, output_folder
from modelyard.sources.tables import read_table


def digit_csv_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse raw digit CSV into a typed table; return each line's status and pixel sum (``ink``).

    Writes ``line_id``, ``label`` and one column per pixel to ``images``, rejected lines to
    ``quarantine`` and the validation results to ``verdicts``.
    """
    output = output_folder(spark, out_dir)
    lines = ensure_parallelism(read_table(spark, data_dir, "digit_lines"), "line_id")
    is_valid = F.col("status") == "ok"
    pixel_sum = F.aggregate(
        "features", F.lit(0).cast("long"), lambda acc, pixel: acc + pixel
    )
    with cached(parse_labelled_lines(lines)) as parsed:
        images = parsed.filter(is_valid).select("line_id", "label", "features")
        output.publish("images", expand_features(images, PIXEL_COLUMNS))
        output.publish("quarantine", parsed.filter(~is_valid).drop("label", "features"))
        line_statuses = parsed.select(
            "line_id", "file_name", "status", "label", pixel_sum.alias("ink")
        )
        return output.deliver("verdicts", line_statuses)


def digit_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV file to identify files with non-numeric columns."""
    return infer_csv_schemas(
        ensure_parallelism(read_table(spark, data_dir, "digit_lines"), "line_id")
    )


def digit_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.2
) -> DataFrame:
    """Sample the training and test images deterministically by ``image_id``."""
    return (
        _read_train_and_test(spark, data_dir)
        .filter(in_sample("image_id", fraction))
        .withColumn("draw", uniform_from_key("image_id"))
    )


def digit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test images by label, including how many have no null pixels."""
    is_complete = all_present("features")

    def count_by_label(dataset: str) -> DataFrame:
        return (
            pack_images(read_table(spark, data_dir, f"digit_{dataset}"))
            .groupBy(F.lit(dataset).alias("dataset"), "label")
            .agg(
                F.count("*").alias("images"), F.count_if(is_complete).alias("complete")
            )
        )

    counts = checkpoint(count_by_label("train").unionByName(count_by_label("test")))
    dataset_totals = counts.groupBy("dataset").agg(
        F.sum("images").alias("dataset_rows")
    )
    return counts.join(F.broadcast(dataset_totals), "dataset").withColumn(
        "share", percent(F.col("images"), F.col("dataset_rows"))
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assemble each training image's pixels into a feature vector and list its nonzero entries.

    Writes complete images to ``vectors``, the rest to ``set_aside`` and row counts to ``counts``.
    """
    output = output_folder(spark, out_dir)
    train = read_all_images(spark, data_dir, "digit_train")
    is_complete = F.col("complete")
    with stored(train.withColumn("complete", all_present("features"))) as images:
        vectors = output.deliver(
            "vectors", as_vector(images.filter(is_complete).drop("complete"))
        )
        output.publish("set_aside", images.filter(~is_complete).drop("complete"))
        count_exprs = [
            F.count_if(is_complete).alias("vectors"),
            F.count_if(~is_complete).alias("set_aside"),
        ]
        output.publish("counts", images.agg(*count_exprs))
    entries = F.transform(
        "values",
        lambda value, index: F.when(value != 0, F.concat_ws(":", index, value)),
    )
    return (
        vectors.withColumn("values", vector_to_array("features").cast("array<long>"))
        .withColumn("entries", F.array_compact(entries))
        .select(
            "image_id",
            "label",
            F.array_size("values").alias("dimension"),
            F.array_size("entries").alias("nonzeros"),
            F.array_join("entries", " ").alias("entries"),
        )
    )


def binarized_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = BINARIZE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Binarize each complete training image and return its pixels as a bit string.

    Writes ``vectors`` with both the ``features`` and ``binarized`` vector columns.
    """
    images = as_vector(read_complete_images(spark, data_dir, "digit_train"))
    vectors = output_folder(spark, out_dir).deliver(
        "vectors", binarize(images, threshold)
    )
    return vectors.withColumn(
        "lit", vector_to_array("binarized").cast("array<int>")
    ).select(
        "image_id",
        "label",
        F.concat_ws("", F.col("lit").cast("array<string>")).alias("bits"),
        F.array_size(F.array_remove("lit", 0)).alias("ones"),
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training labels by descending frequency."""
    dictionary = fit_label_dictionary(read_table(spark, data_dir, "digit_train"))
    return dictionary.withColumnRenamed("frequency", "images")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training and test labels with the training dictionary, skipping unseen labels."""
    dictionary = checkpoint(
        fit_label_dictionary(read_table(spark, data_dir, "digit_train"))
    )
    return encode_labels(
        _read_train_and_test(spark, data_dir), dictionary, row_key="image_id"
    )


def pixel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per label and pixel, including the mean and fraction above threshold."""
    return profile_by_label(
        read_all_images(spark, data_dir, "digit_train"), BINARIZE_THRESHOLD
    )


def pixel_bin_edges(spark: SparkSession, data_dir: str, *, bins: int = 32) -> DataFrame:
    """Compute quantile bin edges for each pixel as decision tree split candidates."""
    return quantile_edges(read_all_images(spark, data_dir, "digit_train"), bins)


def pixel_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pixel's best split by Gini impurity to identify the most discriminative pixels."""
    return best_splits(read_labelled_images(spark, data_dir, "digit_train"))


def _read_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = (
        read_table(spark, data_dir, f"digit_{dataset}").select(
            F.lit(dataset).alias("dataset"), "image_id", "label"
        )
        for dataset in ("train", "test")
    )
    return train.unionByName(test)

"""Per-pixel statistics over the ``features`` array.

Every operator aggregates immediately after exploding the array, so only counts are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.gini import IMPURITY_TOLERANCE
from modelyard.functions.numeric import sum_columns
from modelyard.operators.execution import collect_bounded, stored
from modelyard.operators.labels import MAX_CLASSES
from modelyard.operators.running import OrderedGroups
from modelyard.sources.storage import checkpoint


def profile_by_label(images: DataFrame, threshold: float) -> DataFrame:
    """Compute counts, range, mean, stddev and fraction above ``threshold`` per label and pixel."""
    return (
        _explode_pixels(images, "label")
        .groupBy("label", "pixel")
        .agg(
            F.count("value").alias("present"),
            (F.count("*") - F.count("value")).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.avg((F.col("value") > threshold).cast("int")).alias("lit_share"),
        )
    )


def quantile_edges(images: DataFrame, num_bins: int) -> DataFrame:
    """Compute the edges that split each pixel's values into ``num_bins`` equal-frequency bins.

    Pixel values have low cardinality, so an exact histogram is cheaper than a quantile sketch.
    """
    histogram = (
        _explode_pixels(images)
        .dropna()
        .groupBy("pixel", "value")
        .agg(F.count("*").alias("images"))
    )
    cumulative_counts = (
        OrderedGroups.of(histogram, ["pixel"], ["value"])
        .running_sums({"up_to": F.col("images")})
        .running_sums({"from_on": F.col("images")}, reverse=True)
        .rows()
        .withColumn("below", F.col("up_to") - F.col("images"))
        .withColumn("present", F.col("below") + F.col("from_on"))
    )

    def contains_edge(edge_no: Column) -> Column:
        rank = edge_no * F.col("present")
        return (F.col("below") * num_bins < rank) & (rank <= F.col("up_to") * num_bins)

    edge_numbers = F.filter(F.sequence(F.lit(1), F.lit(num_bins - 1)), contains_edge)
    return cumulative_counts.select(
        "pixel",
        F.explode(edge_numbers).alias("edge_no"),
        F.col("value").alias("edge"),
        "present",
    )


def best_splits(images: DataFrame) -> DataFrame:
    """Find the split threshold that minimizes Gini impurity for each pixel.

    All of a pixel's values are considered, and ties go to the lowest threshold. Images must be
    labelled and have no missing values. Constant pixels are omitted from the result.
    """
    with stored(images.select("label", "features")) as examples:
        classes = collect_bounded(
            examples.groupBy("label").count(), MAX_CLASSES, "distinct labels"
        )
        # Use an empty placeholder class to keep the query plan valid when there are no images.
        class_sizes = {row["label"]: row["count"] for row in classes.to_pylist()} or {
            None: 0
        }
        class_cols = [f"class_{i}" for i in range(len(class_sizes))]
        count_exprs = [F.count_if(F.col("label") == label) for label in class_sizes]
        histogram = (
            _explode_pixels(examples, "label")
            .groupBy("pixel", "value")
            .agg(*count_exprs)
        )
        ordered = OrderedGroups.of(
            histogram.toDF("pixel", "value", *class_cols), ["pixel"], ["value"]
        )

    left_counts = [F.col(f"left_{name}") for name in class_cols]
    right_counts = [
        size - count for size, count in zip(class_sizes.values(), left_counts)
    ]
    left_total = F.col("left_images")
    right_total = F.col("right_images")
    purity = (
        _sum_of_squares(left_counts) / left_total
        + _sum_of_squares(right_counts) / right_total
    )
    candidates = checkpoint(
        ordered.running_sums({f"left_{name}": F.col(name) for name in class_cols})
        .rows()
        .withColumns(
            {
                "left_images": sum_columns(left_counts),
                "right_images": sum_columns(right_counts),
            }
        )
        .filter(right_total > 0)
        .select(
            "pixel",
            F.col("value").alias("threshold"),
            (1 - purity / (left_total + right_total)).alias("impurity"),
            left_total,
            right_total,
        )
    )
    min_impurity_by_pixel = candidates.groupBy("pixel").agg(
        F.min("impurity").alias("least")
    )
    return (
        candidates.join(F.broadcast(min_impurity_by_pixel), "pixel")
        .filter(F.col("impurity") <= F.col("least") + IMPURITY_TOLERANCE)
        .groupBy("pixel")
        .agg(F.min(F.struct(*candidates.columns[1:])).alias("best"))
        .select("pixel", "best.*")
    )


def _sum_of_squares(counts: list[Column]) -> Column:
    return sum_columns([count.cast("double") * count for count in counts])


def _explode_pixels(images: DataFrame, *passthrough_cols: str) -> DataFrame:
    return images.select(
        *passthrough_cols, F.posexplode("features").alias("pixel", "value")
    )

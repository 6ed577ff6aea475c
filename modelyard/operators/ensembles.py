"""Majority voting and pairwise classifier comparison, given one scored row per model and image."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Return each image's most predicted label. Ties are flagged and broken lexicographically."""
    vote_counts = predictions.groupBy("image_id", "predicted_label").agg(
        F.count("predicted_label").cast("int").alias("votes")
    )
    first_top_label = F.min_by(
        "predicted_label", F.struct(-F.col("votes"), "predicted_label")
    )
    last_top_label = F.max_by("predicted_label", F.struct("votes", "predicted_label"))
    return vote_counts.groupBy("image_id").agg(
        F.sum("votes").cast("int").alias("voters"),
        first_top_label.alias("voted_label"),
        F.max("votes").alias("votes"),
        (~first_top_label.eqNullSafe(last_top_label)).alias("tied"),
    )


def paired_outcomes(predictions: DataFrame) -> DataFrame:
    """Compute each model pair's contingency table and McNemar's statistic on their shared images.

    Expects one outcome per image and model. Images are pre-aggregated by outcome pattern, so model
    pairs are generated once per distinct pattern instead of once per image.
    """
    patterns = (
        predictions.dropna(subset="label")
        .groupBy("image_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_id", "correct"))).alias(
                "outcomes"
            )
        )
        .groupBy("outcomes")
        .agg(F.count("*").alias("images"))
    )
    b_outcomes = F.filter(
        "outcomes", lambda outcome: outcome["model_id"] > F.col("a.model_id")
    )
    pairs = patterns.withColumn("a", F.explode("outcomes")).withColumn(
        "b", F.explode(b_outcomes)
    )
    a_correct = F.col("a.correct")
    b_correct = F.col("b.correct")
    only_a, only_b = F.col("only_a"), F.col("only_b")
    return (
        pairs.groupBy(
            F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")
        )
        .agg(
            F.sum("images").alias("images"),
            _count_images_where(a_correct & b_correct).alias("both_right"),
            _count_images_where(a_correct & ~b_correct).alias("only_a"),
            _count_images_where(~a_correct & b_correct).alias("only_b"),
            _count_images_where(~a_correct & ~b_correct).alias("both_wrong"),
        )
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def _count_images_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("images")).otherwise(0))

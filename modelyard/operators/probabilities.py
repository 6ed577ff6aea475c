"""Per-model evaluation metrics for predicted class probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import percent
from modelyard.operators.running import OrderedGroups
from modelyard.operators.scores import label_text

MIN_PROBABILITY = 1e-15


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute accuracy per ``confidence`` bin and cumulative accuracy at or above each bin."""
    bin_no = F.least(F.floor(F.col("confidence") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    bin_stats = (
        scored_df.dropna(subset=["label", "predicted_label", "confidence"])
        .groupBy("model_id", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("confidence").alias("mean_confidence"),
            F.count_if("correct").alias("correct"),
        )
    )
    cumulative_window = Window.partitionBy("model_id").orderBy(F.desc("bin_no"))
    accepted_count = F.sum("row_count").over(cumulative_window)
    return bin_stats.withColumns(
        {
            "accuracy": percent(F.col("correct"), F.col("row_count")),
            "accepted_rows": accepted_count,
            "accepted_accuracy": percent(
                F.sum("correct").over(cumulative_window), accepted_count
            ),
        }
    ).drop("correct")


def probability_losses(df: DataFrame, k: int = 3) -> DataFrame:
    """Compute log loss, Brier score and top-k accuracy on ``with_full_probabilities`` output."""
    true_index = F.col("true_place")
    true_prob = F.col("true_entry")
    true_prob_df = df.withColumn(
        "true_place",
        (F.array_position("dictionary.label_text", label_text()) - 1).cast("int"),
    ).withColumn("true_entry", F.get("probability", true_index))
    errors = F.transform(
        "probability", lambda prob, i: prob - (i == true_index).cast("double")
    )
    squared_error = F.aggregate(
        errors, F.lit(0.0), lambda total, error: total + error * error
    )
    higher_ranked = F.filter(
        "probability",
        lambda prob, i: (prob > true_prob) | ((prob == true_prob) & (i < true_index)),
    )
    return true_prob_df.groupBy("model_id").agg(
        F.count("*").alias("row_count"),
        F.avg(-F.log(F.greatest(true_prob, F.lit(MIN_PROBABILITY)))).alias("log_loss"),
        F.avg(squared_error).alias("brier"),
        percent(F.count_if(F.array_size(higher_ranked) < k), F.count("*")).alias(
            f"top{k}_pct"
        ),
    )


def one_vs_rest_auc(df: DataFrame, model_labels: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class on ``with_full_probabilities`` output.

    Avoids a pairwise join by using a running count of the negatives scored below each positive.
    """
    keys = ["model_id", "label_index"]
    is_positive = F.col("label_text") == label_text()
    counts_by_score = (
        df.select("model_id", "label", "probability", F.inline("dictionary"))
        .withColumn("score", F.get("probability", "label_index"))
        .dropna(subset="score")
        .groupBy(*keys, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    class_stats = (
        OrderedGroups.of(counts_by_score, keys, ["score"])
        .running_sums({"negatives_so_far": F.col("negatives")})
        .rows()
        .groupBy(*keys)
        .agg(
            F.sum(F.col("positives") * negatives_below).alias("wins"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return model_labels.join(class_stats, keys, "left").select(
        *keys,
        "label_text",
        F.zeroifnull("positives").alias("positives"),
        F.zeroifnull("negatives").alias("negatives"),
        F.try_divide("wins", num_pairs).alias("auc"),
    )

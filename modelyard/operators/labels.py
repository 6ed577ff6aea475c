"""Label encoding: map a table's labels to a model's class indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.execution import collect_bounded, join_lookup
from modelyard.operators.running import OrderedGroups

MAX_CLASSES = 1_000

_INDEX_ORDER = ["rarity", "label_text"]


def fit_label_dictionary(train_df: DataFrame) -> DataFrame:
    """Index the distinct non-null labels from 0, in descending order of frequency.

    Ties are broken lexicographically, so '10' precedes '2'. The result has ``label_text``,
    ``label_index`` and ``frequency``, with no limit on the number of labels.
    """
    ordered_labels = OrderedGroups.of(_label_frequencies(train_df), [], _INDEX_ORDER)
    ranked_df = ordered_labels.running_sums({"rank": F.lit(1)}).rows()
    index = (F.col("rank") - 1).cast("int")
    return ranked_df.select("label_text", index.alias("label_index"), "frequency")


def class_labels(train_df: DataFrame) -> tuple[str, ...]:
    """Collect the label strings in class index order, subject to the ``MAX_CLASSES`` limit."""
    sorted_df = _label_frequencies(train_df).orderBy(*_INDEX_ORDER)
    return tuple(
        collect_bounded(sorted_df, MAX_CLASSES, "distinct labels")[
            "label_text"
        ].to_pylist()
    )


def encode_labels(
    df: DataFrame, dictionary_df: DataFrame, *, row_key: str
) -> DataFrame:
    """Add ``label_index``, dropping rows whose label is null or not in the dictionary."""
    return join_lookup(
        df.withColumn("label_text", F.col("label").cast("string")),
        dictionary_df.select("label_text", "label_index"),
        "label_text",
        "inner",
        salt_by=row_key,
    ).drop("label_text")


def _label_frequencies(train_df: DataFrame) -> DataFrame:
    return (
        train_df.dropna(subset="label")
        .groupBy(F.col("label").cast("string").alias("label_text"))
        .agg(F.count("*").alias("frequency"))
        .withColumn("rarity", -F.col("frequency"))
    )

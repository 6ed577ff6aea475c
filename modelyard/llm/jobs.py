"""Reporting jobs that each apply one operator to a data directory's full ``documents`` table.

Large outputs, such as texts or token ids, are reported as digests so that two runs or two versions
of a corpus can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import bpe
from modelyard.llm.language_id import fit_language_identifier, identify_languages
from modelyard.llm.language_model import fit_and_score
from modelyard.llm.packing import split_into_pieces, pack_pieces
from modelyard.llm.quality_classifier import fit_quality_classifier, score_quality
from modelyard.llm.quality_rules import MEASURES, assess_quality
from modelyard.llm.simhash import near_duplicate_groups
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.llm.texts import WHITE_SPACE, text_or_empty
from modelyard.operators.execution import ensure_parallelism
from modelyard.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh from training."""
    scores_df = fit_and_score(read_documents(spark, data_dir), ~in_fold(2, 7))
    return scores_df.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences, splitting them only when necessary."""
    pieces_df = split_into_pieces(read_documents(spark, data_dir), tokenizer)
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return bpe.encode_documents(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        documents, fit_language_identifier(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one third of the ``labels`` from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores_df = score_quality(documents, fit_quality_classifier(documents, labels_df))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and boilerplate metrics and whether it passes the rules."""
    quality_df = assess_quality(read_documents(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return quality_df.select(
        "doc_id", *MEASURES, "base_failed", "kept", n_removed_lines, "n_removed_words"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, then count each document's removed words and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    digest = F.sha2(
        F.trim(F.regexp_replace(text_or_empty("text"), WHITE_SPACE, " ")), 256
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )

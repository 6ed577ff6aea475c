"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema and keep ``n_chars`` in sync with the text.

The first stage drops texts that are null, empty or contain no letters. The third drops rows with a
null ``doc_id`` and removes duplicate rows. Other nulls and any extra columns pass through until
the packing stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.jobs import read_documents
from modelyard.llm.language_id import fit_language_identifier, filter_by_language
from modelyard.llm.packing import split_into_pieces, pack_pieces
from modelyard.llm.quality_rules import filter_by_quality
from modelyard.llm.simhash import drop_near_duplicates
from modelyard.llm.staging import stage, write_table
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.session import get_session
from modelyard.sources.storage import output_folder, scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep confidently classified rows."""
    return filter_by_language(docs, fit_language_identifier(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    return _update_char_count(filter_by_quality(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first. No documents are dropped."""
    return _update_char_count(remove_repeated_passages(docs, report=False))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into pieces and assign each an offset in a 4096-token sequence."""
    packed_df = pack_pieces(split_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    piece_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return packed_df.select(*piece_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage_fn) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), scratch_dir)
        return stage(final_stage_fn(spark, docs, sf_dir))


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Like ``run``, but write each stage's table to ``out_dir`` and return the tables by name.

    Writes are atomic, and a stage is skipped if its table already exists. Reuse a directory to
    resume an interrupted run; use a new one for new input.
    """
    docs = read_documents(spark, sf_dir)
    out = output_folder(spark, out_dir)
    tables = {}
    for name, stage_fn in STAGES:
        if not (out / name).exists():
            with (out / name).staged() as staging_dir:
                write_table(stage_fn(spark, docs, sf_dir), staging_dir)
        docs = tables[name] = out.read(name)
    return tables


def main(argv: list[str] | None = None) -> None:
    """Publish each stage's table and print its row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="the folder for a table per stage")
    args = parser.parse_args(argv)
    for name, df in publish(
        get_session("corpus pipeline"), args.data, args.out
    ).items():
        print(f"{name}: {df.count()} rows")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()

"""Test the pipeline stages on injected bad documents, edge cases and a stored corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows_by_key,
    words_of,
)

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "n_words",
    "fingerprint",
    "component_id",
    "ids",
    "length",
)


def test_each_stage_removes_bad_content_and_preserves_clean_documents(spark):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang, "site")
        for n, lang in enumerate(["north", "south"] * 15)
    ]
    duplicate_passage = " ".join(words_of(clean_rows[4][1])[10:70])
    bad_rows = [
        (100, "12 34 " * 30, "north", "site"),
        (101, "Too short.", "north", "site"),
        (102, "bra ske vin " * 30, "north", "site"),
        (103, clean_rows[2][1].replace("\n", " "), "north", "other"),
        (104, f"{generate_text(104, 70)} {duplicate_passage}", "north", "other"),
    ]
    df, dropped_ids = make_documents(spark, clean_rows + bad_rows), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        input_ids, df = {row.doc_id for row in df.collect()}, stage(step(spark, df, ""))
        dropped_ids.append(sorted(input_ids - {row.doc_id for row in df.collect()}))
    assert dropped_ids == [[100], [101, 102], [103], []]
    expected_df = make_documents(
        spark, [*clean_rows, (104, generate_text(104, 70) + " ", "north", "other")]
    )
    assert df.schema == expected_df.schema
    assert sorted(df.collect()) == expected_df.collect()


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, name, step):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1), "north"),
        *[(51, generate_text(2, 20_000), "north")] * 2,
    ]
    df = make_documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    actual_df = step(spark, df, "")
    actual = actual_df.collect()
    assert 51 in {row.doc_id for row in actual}
    if name != "packing":
        assert actual_df.dtypes == df.dtypes
        assert {row[column] for row in actual for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
    assert step(spark, make_documents(spark, []), "").collect() == []


def test_pipeline_packs_stored_corpus_into_full_sequences(spark, small_tables):
    pieces = corpus_pipeline.run(spark, small_tables).collect()
    output_ids = {piece.doc_id for piece in pieces}
    input_ids = set(read_rows_by_key(small_tables))
    assert output_ids < input_ids and len(output_ids) > 0.7 * len(input_ids)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    n_tokens = sum(piece.length for piece in pieces)
    assert len({piece.sequence_id for piece in pieces}) <= n_tokens // 4096 + 2


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    expected = sorted(corpus_pipeline.run(spark, small_tables).collect())

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.publish(spark, small_tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    tables = corpus_pipeline.publish(spark, small_tables, str(tmp_path))
    assert list(tables) == [name for name, _ in stages]
    assert sorted(tables["packing"].collect()) == expected

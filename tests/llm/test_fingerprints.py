"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from modelyard.llm import fingerprints
from tests.comparing import physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, words_of


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def estimate_similarity(spark, pairs, k=fingerprints.SKETCH_SIZE):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fingerprints.sketch(name, k).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_shingles(a, k),
    ).collect()


def compute_exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_similarity_is_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1, 36) + " " + generate_text(2, 30),
        generate_text(1, 100),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert [tuple(row) for row in estimate_similarity(spark, pairs)] == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_long_text_estimates_are_within_sampling_error(spark):
    shared_text = generate_text(0, 40_000)
    pairs = [
        (
            f"{shared_text} {generate_text(1, n_extra)}",
            f"{generate_text(2, 30_000)} {shared_text}",
        )
        for n_extra in (0, 60_000)
    ]
    for actual, pair in zip(estimate_similarity(spark, pairs, k=1024), pairs):
        jaccard, containment, n_shingles = compute_exact_similarity(*pair)
        assert actual[:2] == pytest.approx((jaccard, containment), abs=0.05)
        assert actual[2] == pytest.approx(n_shingles, rel=0.1)


def test_containment_is_null_when_text_is_too_short_to_be_sampled(spark):
    assert (
        estimate_similarity(
            spark, [("just five words in all", generate_text(0, 20_000))], k=4
        )[0][1]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = words_of(generate_text(0, 3000))
    rows = [(1, " ".join(words[i : i + 104])) for i in range(0, 2996, 100)]
    chunks_df = fingerprints.fingerprint_documents(
        make_documents(spark, [*rows, *rows, (None, None)])
    )
    full_sketch = (
        spark.range(1).select(fingerprints.sketch(F.lit(" ".join(words)))).first()[0]
    )
    assert dict(fingerprints.merge_sketches_by_key(chunks_df, "doc_id").collect()) == {
        1: full_sketch,
        None: [],
    }
    half_sketches = (
        fingerprints.sketch(F.lit(" ".join(chunk)))
        for chunk in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1).select(fingerprints.merge_sketches(*half_sketches)).first()[0]
        == full_sketch
    )


def test_preserves_rows_and_replaces_conflicting_column(spark):
    df = make_documents(spark, [(1, "a b"), (1, "a\n b"), (None, None)]).withColumn(
        "Sketch", F.lit(0)
    )
    first, second, empty = fingerprints.fingerprint_documents(df).collect()
    assert first.sketch == second.sketch != empty.sketch == []
    assert fingerprints.fingerprint_documents(make_documents(spark, [])).count() == 0


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = physical_plan(fingerprints.fingerprint_documents(df))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

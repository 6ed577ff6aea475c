"""Test that models produce the same results after a save/load round trip."""

import pytest
from pyspark.sql import functions as F

from modelyard.llm import saved_models
from modelyard.llm.language_id import fit_language_identifier, identify_languages
from modelyard.llm.language_model import fit_language_model, score_documents
from modelyard.llm.quality_classifier import fit_quality_classifier, score_quality
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text

ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(["north", "east"] * 10)
]


@pytest.fixture(params=[ROWS, []], ids=["some texts", "no texts"])
def training(spark, request):
    return make_documents(spark, request.param)


@pytest.fixture
def unseen(spark):
    return make_documents(
        spark,
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    generate_text(98),
                    generate_text(99, language="east"),
                ]
            )
        ),
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def assert_same_results(predict, df, fitted, loaded):
    assert sorted(predict(df, loaded).collect()) == sorted(
        predict(df, fitted).collect()
    )


def test_language_identifier_round_trips_and_rejects_overwrite(
    spark, training, unseen, path
):
    fitted = fit_language_identifier(training, steps=20)
    saved_models.save_language_identifier(spark, fitted, path)
    loaded = saved_models.load_language_identifier(spark, path)
    assert_same_results(identify_languages, unseen, fitted, loaded)
    with pytest.raises(FileExistsError):
        saved_models.save_language_identifier(spark, fitted, path)


def test_quality_classifier_round_trips(spark, training, unseen, path):
    labels_df = training.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    fitted = fit_quality_classifier(training, labels_df)
    saved_models.save_quality_classifier(spark, fitted, path)
    loaded = saved_models.load_quality_classifier(spark, path)
    assert_same_results(score_quality, unseen, fitted, loaded)


def test_language_model_round_trips_with_frequent_contexts(
    spark, training, unseen, path
):
    fitted = fit_language_model(training, shard_tokens=30)
    assert len(fitted.layout.common["context"]) or training.isEmpty()
    saved_models.save_language_model(spark, fitted, path)
    loaded = saved_models.load_language_model(spark, path)
    assert_same_results(score_documents, unseen, fitted, loaded)

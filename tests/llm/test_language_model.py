"""Test the sharded trie language model against a dictionary-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm import jobs, vocabulary
from modelyard.llm.elias_fano import EliasFano
from modelyard.llm.language_model import (
    DISCOUNT,
    fit_and_score,
    fit_language_model,
    score_documents,
)
from modelyard.llm.ngram_trie import PROBABILITIES, build_trie, mmap_trie, quantise
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    read_rows_by_key,
    words_of,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(generate_text(seed % 30, 150) for seed in range(40)),
        ]
    ),
    *[
        (100, "the same row"),
        (100, "the same row"),
        (None, "no key"),
        (102, generate_text(0, 30_000)),
    ],
]


class ReferenceLanguageModel:
    def __init__(
        self, texts, order=3, rounding=lambda p: PROBABILITIES[quantise(np.array(p))]
    ):
        self.order, self.rounding = order, rounding
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.totals = Counter(
            ngram[start:-1] for ngram in ngrams for start in range(order)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)

    def grams(self, text):
        tokens = [*[None] * (self.order - 1), *words_of(ascii_lower(text)), None]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 1) / (total + self.followers[()] + 1)
        if not total:
            return self.probability(ngram[1:])
        backoff = self.rounding(DISCOUNT * self.followers[ngram[:-1]] / total)
        return self.rounding(
            max(count - DISCOUNT, 0) / total
        ) + backoff * self.probability(ngram[1:])

    def row(self, text):
        ngrams = self.grams(text)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.totals[()],
            unigram_score,
            score,
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**61), min_size=1, max_size=200),
    st.lists(st.integers(0, 50) | st.integers(0, 2**62)),
)
def test_elias_fano_finds_values_and_successors(values, extra_targets):
    values, targets = np.sort(values), np.array(values + extra_targets)
    encoded = EliasFano.encode(values)
    indices, is_match = encoded.successor(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("backed_by_file", [True, False])
def test_mmap_trie_is_compact_and_handles_present_and_missing_ngrams(
    tmp_path, backed_by_file
):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.zipf(1.3, (20_000, 3)) % 5000, axis=0)
    queries = rng.zipf(1.3, (5000, 3)) % 6000
    probabilities = {tuple(ngram): rng.random() for ngram in ngrams}
    backoffs = {ngram[:2]: rng.random() for ngram in probabilities}
    trie_bytes = build_trie(
        ngrams.T, np.array([*probabilities.values()]), np.array([*backoffs.values()])
    )
    actual = mmap_trie(trie_bytes, str(tmp_path) if backed_by_file else None).look_up(
        queries.T
    )
    expected = [
        (probabilities.get(ngram, 0), backoffs.get(ngram[:2], 1))
        for ngram in map(tuple, queries)
    ]
    assert np.allclose(PROBABILITIES[np.transpose(actual)], expected, rtol=0.08, atol=0)
    assert len(trie_bytes) < 6 * len(ngrams)
    assert not list(tmp_path.iterdir())


def test_smoothed_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel(["a b a c", "b a b", ""], rounding=float)
    for context in [(None, None), ("a", "b"), ("c", "a"), ("new", "new")]:
        probabilities = (
            model.probability((*context, word)) for word in ("a", "b", "c", None, "new")
        )
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(3, 1_000_000), (3, 1000), (2, 1000), (4, 9000)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, shard_tokens):
    df = make_documents(spark, ROWS).withColumns(
        {"id": F.lit("x"), "training": F.lit(0), "score": F.lit(0)}
    )
    actual_df = fit_and_score(
        df, F.col("doc_id") % 3 != 0, order=order, shard_tokens=shard_tokens
    )
    reference = ReferenceLanguageModel(
        [text for doc_id, text in ROWS if (doc_id or 0) % 3], order
    )
    expected = [
        (doc_id, bool((doc_id or 0) % 3), *reference.row(text)) for doc_id, text in ROWS
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_scores_match_reference_with_small_vocabulary_buckets(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "TEXT_BYTES_PER_BUCKET", 100)
    rows = ROWS[:40]
    actual_df = fit_and_score(
        make_documents(spark, rows).repartition(4), F.lit(True), shard_tokens=20
    )
    reference = ReferenceLanguageModel(text for _, text in rows)
    assert_same_rows(
        actual_df.collect(),
        [(doc_id, True, *reference.row(text)) for doc_id, text in rows],
    )


def test_fitted_model_scores_unseen_texts(spark):
    model = fit_language_model(make_documents(spark, ROWS[:40]), shard_tokens=500)
    reference = ReferenceLanguageModel(text for _, text in ROWS[:40])
    for rows in (ROWS[30:], [(1, "unseen")]):
        actual_df = score_documents(make_documents(spark, rows), model)
        assert_same_rows(
            actual_df.collect(),
            [(doc_id, False, *reference.row(text)) for doc_id, text in rows],
        )


@pytest.mark.parametrize("fitted_first", [False, True])
def test_unseen_word_backs_off_from_frequent_context_in_any_shard(spark, fitted_first):
    rare_words = [f"other{n}" for n in range(20)]
    training_texts = ["a b c"] * 600 + [" ".join(rare_words)]
    rows = list(
        enumerate(
            [*training_texts, *(f"a b {word}" for word in [*rare_words, "unknown", ""])]
        )
    )
    df = make_documents(spark, rows)
    is_training = F.col("doc_id") < len(training_texts)
    if fitted_first:
        actual_df = score_documents(
            df, fit_language_model(df.filter(is_training), shard_tokens=1000)
        )
    else:
        actual_df = fit_and_score(df, is_training, shard_tokens=1000)
    reference = ReferenceLanguageModel(training_texts)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in rows]
    assert_same_rows(actual_df.drop("trained").collect(), expected)


def test_handles_empty_input_and_empty_training_set(spark):
    assert fit_and_score(make_documents(spark, []), F.lit(True)).collect() == []
    df = make_documents(spark, [(1, "a b")])
    expected = [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert fit_and_score(df, F.lit(False)).collect() == expected
    assert (
        score_documents(df, fit_language_model(make_documents(spark, []))).collect()
        == expected
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_tables):
    rows = jobs.language_model_scores(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(read_rows_by_key(medium_tables))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.median(gains) > 0

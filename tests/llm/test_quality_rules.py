"""Test quality metrics against a reference, and boilerplate removal on synthetic hosts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.quality_rules import QualityLimits, assess_quality, filter_by_quality
from modelyard.operators import execution
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows_by_key,
    words_of,
)

FOOTER = generate_text("footer", 30, line_words=30)


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_computes_metrics_per_row_for_edge_cases(spark):
    repeated_phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "<a>|#b\n \n<a>|#b\n \n<a>|#b ",
        f"{repeated_phrase} {generate_text(2, 42)} {repeated_phrase}",
        generate_text(3, 80_000),
    ]
    rows = [
        *enumerate(texts),
        (12, texts[12]),
        (None, texts[12]),
        (12, f"{repeated_phrase} {generate_text(2, 41)} {repeated_phrase}"),
    ]
    df = make_documents(spark, rows).withColumns(
        {"row": F.lit(0), "kept": F.lit("x"), "n_words": F.lit(0)}
    )
    actual = [
        (*row[:6], row.base_failed, row.kept) for row in assess_quality(df).collect()
    ]
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert assess_quality(make_documents(spark, [])).collect() == []
    assert [
        row.kept for row in assess_quality(make_documents(spark, [(1, None)])).collect()
    ] == [False]


@pytest.mark.parametrize("broadcast_bytes", [execution.MAX_BROADCAST_BYTES, 0])
def test_removes_line_only_on_hosts_where_it_is_frequent(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def make_page(doc_id, host, n_words=36):
        footer = FOOTER.upper() if doc_id % 2 else FOOTER
        return (
            doc_id,
            f"{generate_text(doc_id, n_words)}\n\n{footer}  {doc_id:03d}",
            None,
            host,
        )

    rows = [
        *(make_page(n, "busy") for n in range(6)),
        *(make_page(n, "calm") for n in range(10, 15)),
    ]
    rows += [
        *(make_page(n, None) for n in range(20, 26)),
        make_page(30, "busy", n_words=12),
    ]
    actual = {
        row.doc_id: row for row in assess_quality(make_documents(spark, rows)).collect()
    }
    assert [actual[n].removed_lines for n in (0, 1, 10, 20, 30)] == [
        [4],
        [4],
        [],
        [4],
        [2],
    ]
    assert actual[0].n_removed_words == 31
    assert [
        (n, row.depleted, row.base_failed) for n, row in actual.items() if not row.kept
    ] == [(30, True, False)]

    df = make_documents(spark, rows + rows[:1]).withColumn("kept", F.lit("mine"))
    filtered_df = filter_by_quality(df)
    expected = [
        (doc_id, text if host == "calm" else generate_text(doc_id, 36) + "\n")
        for doc_id, text, _, host in rows[:-1]
    ]
    assert filtered_df.columns == df.columns
    assert sorted(row[:2] for row in filtered_df.collect()) == sorted(
        expected + expected[:1]
    )


def test_keeps_duplicate_documents_and_lines_rare_on_large_host(spark):
    rows = [(n, generate_text(0), "copies") for n in range(20)]
    rows += [
        (n, generate_text(n) + f"\n{FOOTER}" * (n < 110), "large")
        for n in range(100, 300)
    ]
    df = make_documents(spark, rows)
    filtered_df = filter_by_quality(df, QualityLimits(max_line_percent=5))
    assert sorted(filtered_df.collect()) == sorted(df.collect())


@pytest.mark.parametrize("broadcast_bytes", [execution.MAX_BROADCAST_BYTES, 0])
def test_removes_rare_notices_on_large_host_but_keeps_short_lines_and_near_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # These notices are synthetic test data.
    notice = "Example licence applies."
    rarer_notice = "Printed by the Example press."
    footers = [FOOTER] * 6 + [notice] * 6 + ["Thank you."] * 9 + [rarer_notice] * 5
    texts = [f"{generate_text(n)}\n{footer}" for n, footer in enumerate(footers)]
    texts += [texts[-1]] * 4
    texts += [
        f"{generate_text('story')}\n{notice}\n{generate_text(n, 24)}"
        for n in range(30, 39)
    ]
    texts += [generate_text(n) for n in range(39, 2000)]
    actual = assess_quality(make_documents(spark, enumerate(texts))).collect()
    removed_lines = {
        row.doc_id: row.removed_lines for row in actual if row.removed_lines
    }
    assert removed_lines == dict.fromkeys([*range(12), *range(30, 39)], [5])
    assert [row.kept for row in actual] == [True] * len(texts)


def test_quality_job_matches_reference_metrics(spark, medium_tables):
    rows = jobs.quality_verdicts(spark, medium_tables).collect()
    expected = [
        (doc_id, *reference_quality_metrics(row["text"]))
        for doc_id, row in read_rows_by_key(medium_tables).items()
    ]
    assert sorted(row[:7] for row in rows) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.97 * sum(
        not row.base_failed for row in rows
    )

"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from modelyard.sources.tables import inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    read_rows_by_key,
    words_of,
)


def reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints, max_distance=2):
    groups = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in groups else [root_id]
        for doc_id in queue:
            for candidate_id, value in fingerprints.items():
                if (
                    candidate_id not in groups
                    and (value ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    groups[candidate_id] = root_id
                    queue.append(candidate_id)
    return groups


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(2, 1024), (2, 40), (3, 100), (0, 10)]
)
def test_groups_fingerprint_chains_and_dense_clusters_exactly(
    spark, max_distance, max_cell
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        values.append(rng.choice(values[-3:] + values[:3]) ^ flip_mask)
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    df = inline_table(spark, rows, "doc_id long, fingerprint long")
    actual = group_fingerprints(
        df, max_distance=max_distance, max_cell=max_cell
    ).collect()
    expected = reference_duplicate_groups(fingerprints, max_distance)
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        expected.items()
    )


def test_assigns_group_to_every_edge_case_row(spark):
    long_text = generate_text(0, 70_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "TWO  words", long_text, long_text + " more"])
    )
    rows = [*texts.items(), (3, "one"), (None, "one")]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (doc_id, to_signed_int64(value), groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    df = make_documents(spark, rows).withColumns(
        {"fingerprint": F.lit("x"), "salt": F.lit(0)}
    )
    actual = near_duplicate_groups(df).collect()
    assert Counter(actual) == Counter(
        [*expected, expected[3], (None, *expected[3][1:])]
    )
    assert [groups[doc_id] for doc_id in (1, 2, 11, 13)] == [0, 0, 4, 12]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1).upper()),
        (2, generate_text(1).upper()),
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    df = make_documents(spark, rows).withColumns(
        {"component_id": F.lit("mine"), "a.b": F.lit(1)}
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(
        (row.doc_id, row.component_id) for row in deduplicated_df.collect()
    ) == [(2, "mine"), (7, "mine")]
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_simhash_job_matches_pairwise_reference(spark, small_tables):
    fingerprints = {
        doc_id: reference_simhash(row["text"])
        for doc_id, row in read_rows_by_key(small_tables).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_duplicate_groups(fingerprints).items()
    ]
    assert sorted(jobs.simhash_groups(spark, small_tables).collect()) == sorted(
        expected
    )

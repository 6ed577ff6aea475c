"""Test that packing places each token once, without gaps, in a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm import bpe, jobs
from modelyard.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from modelyard.llm.packing_plan import best_fit, plan_sequences
from modelyard.sources.tables import inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows_by_key,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def count_best_fit_bins(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        free = min((free for free in free_capacities if free >= length), default=None)
        if free is not None:
            free_capacities.remove(free)
        free_capacities.append((free or capacity) - length)
    return len(free_capacities)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


def get_packed_lengths(rows, capacity):
    packed_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == packed_lengths[row.sequence_id]
        packed_lengths[row.sequence_id] += row.length
    assert (
        sorted(packed_lengths) == list(range(len(packed_lengths)))
        and max(packed_lengths.values()) <= capacity
    )
    return list(packed_lengths.values())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(bpe.read_tokenizer())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_places_each_piece_once_within_capacity(lengths):
    placed_counts = Counter()
    for runs, n_sequences in plan_sequences(np.bincount(lengths, minlength=41)):
        assert (
            sum(length * n_pieces for length, n_pieces in runs) <= 40
            and n_sequences > 0
        )
        for length, n_pieces in runs:
            placed_counts[length] += n_pieces * n_sequences
    assert placed_counts == Counter(lengths)
    assert count_sequences(best_fit(Counter(lengths), 40)) == count_best_fit_bins(
        lengths, 40
    )


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [51, 27, 26, 23, 23] * 6
    assert count_best_fit_bins(lengths, 100) == 11
    assert count_sequences(plan_sequences(np.bincount(lengths, minlength=101))) == 9


def test_uses_remaining_capacity_when_no_exact_fit_exists():
    assert (
        count_sequences(plan_sequences(np.bincount([71, 25] * 40, minlength=101))) == 40
    )


@pytest.mark.parametrize("copies", [1, 10**6])
def test_lognormal_lengths_pack_near_optimally_at_any_scale(copies):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 30_000).astype(int) % 4096 + 1
    patterns = plan_sequences(np.bincount(lengths, minlength=4097) * copies)
    assert count_sequences(patterns) <= 1.001 * lengths.sum() * copies / 4096


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 5000)),
        (51, "twice"),
        (51, "twice"),
        (None, "a"),
    ]
    rows += [
        (60, "a " * 63),
        (61, "a " * 64),
        *((100 + n, generate_text(n, n)) for n in range(30)),
    ]
    df = make_documents(spark, rows).withColumns({"piece": F.lit("x"), "key": F.lit(0)})
    pieces_df = split_into_pieces(df, capacity=64).withColumns(
        {"offset": F.lit("x"), "count": F.lit(0)}
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_packed_lengths(actual, 64)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    pieces_df = inline_table(
        spark, [(n, 0, 7 if n % 2 else n % 50 + 1) for n in range(3000)], PIECE_SCHEMA
    )
    first, second = (
        pack_pieces(pieces_df.repartition(n), capacity=50).collect() for n in (1, 7)
    )
    assert sorted(first) == sorted(second) and len(first) == 3000
    get_packed_lengths(first, 50)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(split_into_pieces(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            inline_table(spark, [(1, 0, None), (2, 0, 0), (3, 0, 4097)], PIECE_SCHEMA)
        )


def test_packing_job_matches_reference_tokenizer_and_is_near_optimal(
    spark, medium_tables
):
    actual = jobs.packed_pieces(spark, medium_tables).collect()
    expected = expected_pieces(
        (
            (doc_id, row["text"])
            for doc_id, row in read_rows_by_key(medium_tables).items()
        ),
        4096,
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    packed_lengths = get_packed_lengths(actual, 4096)
    assert len(packed_lengths) <= sum(packed_lengths) // 4096 + 2

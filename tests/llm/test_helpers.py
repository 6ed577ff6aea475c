"""Test the array, text and graph helpers used by the operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm import parcels
from modelyard.llm.arrays import (
    distinct_rows,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
)
from modelyard.llm.components import EDGE_SCHEMA, connected_components, jump_pointers
from modelyard.llm.parcels import (
    MIN_COMPRESSED_ITEMS,
    partition_by_target,
    pack,
    pack_all,
    unpack,
    unpack_all,
)
from modelyard.llm.texts import iter_block_slices, split_lines, split_words
from modelyard.sources.storage import scratch_folder
from modelyard.sources.tables import inline_table
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.text("ab é\t\n\r\x0b\x0c\x1c\xa0", max_size=30), min_size=1, max_size=6
)
BATCH_SIZES = st.sampled_from([0, 1, 3, MIN_COMPRESSED_ITEMS - 1, MIN_COMPRESSED_ITEMS])


@settings(deadline=None)
@given(TEXTS)
def test_word_and_line_splitting_match_reference(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    words = split_words(sliced)
    lines = split_lines(sliced)
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    numbered_lines = list(zip(lines.numbers, lines.texts.to_pylist()))
    for row, text in enumerate(texts):
        assert decoded_words[words.offsets[row] : words.offsets[row + 1]] == words_of(
            text
        )
        non_blank_lines = [
            (i, line) for i, line in enumerate(text.split("\n")) if words_of(line)
        ]
        assert (
            numbered_lines[lines.offsets[row] : lines.offsets[row + 1]]
            == non_blank_lines
        )


@settings(deadline=None)
@given(TEXTS)
def test_blocks_cover_all_rows_in_order(texts):
    assert [
        text
        for block in iter_block_slices(pa.array(texts), 16)
        for text in texts[block]
    ] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), min_size=1
    )
)
def test_pack_unpack_round_trip(columns):
    unpacked = unpack(pack(*(np.array(column, np.int64) for column in columns)))
    assert [column.tolist() for column in unpacked] == columns


@settings(deadline=None)
@given(
    st.lists(BATCH_SIZES, min_size=1),
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.sampled_from([0, 40, 127, 128]),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_unpack_all_handles_mixed_batch_sizes_in_any_order(sizes, values, n_columns):
    sizes, offsets = np.array(sizes), sizes_to_offsets(sizes)
    columns = np.random.default_rng(0).choice(
        np.array(values, np.int64), (n_columns, sizes.sum())
    )
    order = np.random.default_rng(1).permutation(len(sizes))
    shuffled = pack_all(offsets, *columns).take(order)
    unpacked, actual_sizes = unpack_all(pa.chunked_array([shuffled[:1], shuffled[1:]]))
    assert actual_sizes.tolist() == sizes[order].tolist()
    assert np.array_equal(
        unpacked, columns[:, concat_ranges(offsets[order], sizes[order])]
    )


def test_high_fan_out_skips_per_batch_compression(monkeypatch):
    monkeypatch.delattr(parcels, "pack")
    monkeypatch.delattr(parcels, "unpack")
    targets = np.random.default_rng(0).integers(10**7, size=200_000)
    partitions = partition_by_target(targets)
    (unpacked,), sizes = unpack_all(pa.chunked_array([partitions.pack(targets)]))
    assert (
        unpacked.tolist()
        == np.repeat(partitions.targets, sizes).tolist()
        == sorted(targets)
    )


def test_distinct_rows_handles_keys_wider_than_64_bits():
    rows = np.random.default_rng(0).integers(0, 3, (500, 4)) * 2**38
    first_indices, group_ids = distinct_rows(list(rows.T))
    assert rows[first_indices].tolist() == np.unique(rows, axis=0).tolist()
    assert (rows[first_indices][group_ids] == rows).all()


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([0, 1, 5, 9]), np.array([5, 3, 7, 12]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 12])


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_shuffled_chain_and_star(spark, links_per_task):
    chain = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1000)),
        (-5, -5),
        (7, 7),
    ]
    with scratch_folder(spark) as scratch:
        actual_df = connected_components(
            inline_table(spark, edges, EDGE_SCHEMA), scratch, links_per_task
        )
        expected = [(n, 0) for n in range(1, 120)] + [
            (n, 900) for n in range(901, 1001)
        ]
        assert sorted(actual_df.collect()) == expected


def test_pointer_jumping_spreads_skewed_node_across_partitions(spark, many_partitions):
    edges = [(1, 0), *((leaf, 1) for leaf in range(2, 4000))]
    rows = (
        jump_pointers(inline_table(spark, edges, EDGE_SCHEMA))
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [(node, 0) for node, _ in edges]
    assert max(Counter(row[2] for row in rows).values()) < len(edges) / 4

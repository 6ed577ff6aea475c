"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Only a length histogram is collected to the driver. ``packing_plan`` converts it into packing
patterns, and each piece is assigned a position from its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm import bpe
from modelyard.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from modelyard.llm.packing_plan import PackingPattern, plan_sequences
from modelyard.llm.staging import stage
from modelyard.llm.texts import (
    iter_row_blocks,
    temp_column_name,
    struct_array,
    text_or_empty,
    with_fields,
)

CAPACITY = 4096
END_ID = 1
PIECES_PER_SALT = 64

_MAX_SALT_BUCKETS = 2**16


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the document ``key``, the ``piece`` index, its ``start`` token offset in the
    document, its ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text yields one single-token piece. Rows with null or duplicate keys are also processed. Other
    columns are neither read nor returned.
    """
    tokenizer_broadcast = bpe.broadcast_tokenizer(documents.sparkSession, tokenizer)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, bpe.BLOCK_BYTES):
            encoded = bpe.get_worker_encoder(tokenizer_broadcast).encode(block["text"])
            yield _split_block(block["key"], encoded, capacity, end_id)

    input_df = documents.select(key, text_or_empty(text)).toDF("key", "text")
    schema = (
        f"key {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return input_df.mapInArrow(encode_and_split, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame, *, key: str = "doc_id", capacity: int = CAPACITY
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, without gaps.

    The input requires ``key``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ValueError. Existing ``sequence_id`` and ``offset`` columns are overwritten and all others
    are preserved. Duplicate rows are placed separately. The result is independent of partitioning.
    """
    salt_col = temp_column_name()
    rank_col = temp_column_name()
    length = F.col("length")
    pieces = stage(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    histogram = pieces.groupBy(F.when(length.between(1, capacity), length)).count()
    for value, count in histogram.collect():
        if value is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[value] = count

    # Salt each length in proportion to its count so that common lengths do not skew the ranking.
    num_buckets = _array_literal(
        np.clip(counts // PIECES_PER_SALT, 1, _MAX_SALT_BUCKETS)
    )[length.cast("int")]
    salted = pieces.withColumn(salt_col, F.pmod(F.xxhash64(key, "piece"), num_buckets))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    )
    num_shorter = _array_literal(sizes_to_offsets(counts))[length.cast("int")]
    bucket_start_rank = (num_shorter + cumulative_count - F.col("count")).alias(
        rank_col
    )
    buckets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, bucket_start_rank)
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy(key, "piece")
        )
        - 1
    )
    ranked = salted.join(buckets.hint("merge"), ["length", salt_col])
    ranked = ranked.withColumn(rank_col, F.col(rank_col) + rank_in_bucket)
    ranked = ranked.select(*(salted[f"`{name}`"] for name in pieces.columns), rank_col)
    return with_fields(
        ranked, _placement_for_rank(F.col(rank_col), plan_sequences(counts))
    ).drop(rank_col)


def assemble_sequences(packed: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and its pieces' ``keys`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("pieces.key").alias("keys"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_block(
    keys: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype("<u4")
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = sizes_to_offsets(lengths * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid sending each value to the JVM separately."""
    return F.split(F.lit(" ".join(map(str, values.tolist()))), " ").cast("array<long>")


def _placement_for_rank(rank: Column, patterns: list[PackingPattern]) -> Column:
    """Map a piece's global rank, ordered by length, to its ``sequence_id`` and ``offset``."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            runs.append((length, first_sequence, offset, num_pieces, pattern.sequences))
            offset += length * num_pieces
        first_sequence += pattern.sequences
    lengths, first_sequences, offsets, num_pieces, num_sequences = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = sizes_to_offsets(num_pieces * num_sequences)

    def compute_placements(ranks: pa.Array) -> pa.Array:
        run_ids = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        sequence, position = np.divmod(
            ranks.to_numpy() - first_ranks[run_ids], num_pieces[run_ids]
        )
        return struct_array(
            sequence_id=first_sequences[run_ids] + sequence,
            offset=offsets[run_ids] + position * lengths[run_ids],
        )

    return F.arrow_udf(compute_placements, "sequence_id long, offset long")(rank)

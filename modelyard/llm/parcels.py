"""Serialise integer arrays into compact binary payloads.

Each shuffled row costs about 20 bytes and a microsecond. Operators that shuffle one item per word
of the corpus therefore batch all items from one text block for one target into a single row.

The number of targets grows with the corpus, so payloads shrink, eventually to one item each. Small
payloads are encoded and decoded in bulk as varints instead of being compressed individually. This
keeps the per-item cost bounded regardless of the number of targets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from modelyard.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)
from modelyard.llm.texts import utf8_bytes

MIN_COMPRESSED_ITEMS = 128

_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


@dataclass(frozen=True)
class Partitioning:
    """Sorted ``targets`` with their item indices concatenated in ``items``, delimited by ``offsets``."""

    targets: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.targets)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(self.targets.tolist(), np.split(self.items, self.offsets[1:-1]))

    def pack(self, *columns: np.ndarray) -> pa.Array:
        """Return one payload per target, containing its items from every column."""
        return pack_all(self.offsets, *(column[self.items] for column in columns))


def partition_by_target(targets: np.ndarray) -> Partitioning:
    """Group items by non-negative target ID, preserving their order within each target."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(targets[order]))
    return Partitioning(
        targets[order[starts]].astype(np.int64), order, np.append(starts, len(order))
    )


def pack(*columns: np.ndarray) -> bytes:
    """Split integer arrays into byte planes and compress them with Zstandard."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        values = np.ascontiguousarray(column, "<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(np.array([len(values), byte_width], "<u4").tobytes())
        )
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a payload into signed 64-bit integer arrays."""
    content = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    columns, offset = [], 0
    while offset < len(content):
        size, byte_width = np.frombuffer(content, "<u4", 2, offset).tolist()
        values = np.zeros((size, 8), np.uint8)
        for plane in range(byte_width):
            values[:, plane] = np.frombuffer(
                content, np.uint8, size, offset + 8 + plane * size
            )
        columns.append(values.view("<i8").ravel())
        offset += 8 + size * byte_width
    return columns


def pack_all(offsets: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """Split a few equal-length arrays at ``offsets`` into payloads that ``unpack_all`` can decode."""
    starts = offsets[:-1]
    ends = offsets[1:]
    sizes = np.diff(offsets)
    is_large = sizes >= MIN_COMPRESSED_ITEMS
    spans = map(slice, starts[is_large], ends[is_large])
    compressed = pa.array(
        [pack(*(column[span] for column in columns)) for span in spans], pa.binary()
    )
    varint_indices = concat_ranges(starts[~is_large], sizes[~is_large])
    items = np.column_stack(
        [column[varint_indices].astype(np.uint64) for column in columns]
    )
    payloads = pa.concat_arrays(
        [_encode_varint_payloads(items, sizes[~is_large]), compressed]
    )
    return payloads.take(np.argsort(np.argsort(is_large, kind="stable"), kind="stable"))


def unpack_all(payloads: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode one or more same-schema payloads into concatenated columns and per-payload item counts."""
    combined = payloads.cast(pa.large_binary()).combine_chunks()
    content, offsets = utf8_bytes(combined)
    is_compressed = content[offsets[:-1]] == zstandard.FRAME_HEADER[0]
    decompressed = [unpack(combined[i].as_py()) for i in np.flatnonzero(is_compressed)]
    num_columns = len(decompressed[0]) if decompressed else int(content[0])
    sizes = np.empty(len(combined), np.int64)
    items, sizes[~is_compressed] = _decode_varint_payloads(
        combined.filter(~is_compressed), num_columns
    )
    sizes[is_compressed] = [len(arrays[0]) for arrays in decompressed]
    starts = sizes_to_offsets(sizes)[:-1]
    varint_indices = concat_ranges(starts[~is_compressed], sizes[~is_compressed])
    columns = [np.empty(sizes.sum(), np.int64) for _ in range(num_columns)]
    for column, values, *chunks in zip(columns, items.T, *decompressed):
        column[varint_indices] = values
        for start, chunk in zip(starts[is_compressed], chunks):
            column[start : start + len(chunk)] = chunk
    return columns, sizes


def _encode_varint_payloads(items: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each payload as a column count followed by its items, using base-128 varints.

    The count also distinguishes them from compressed payloads, whose first byte is always larger.
    """
    num_columns = items.shape[1]
    values = np.insert(
        items.ravel(), sizes_to_offsets(sizes * num_columns)[:-1], num_columns
    )
    offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_THRESHOLDS, values, side="right") + 1
    )
    content = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        content[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    payload_offsets = pa.array(
        offsets[sizes_to_offsets(sizes * num_columns + 1)], pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [*payload_offsets.buffers(), pa.py_buffer(content)]
    )


def _decode_varint_payloads(
    payloads: pa.Array, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint payloads into a matrix with one row per item, and per-payload item counts."""
    content, offsets = utf8_bytes(payloads)
    is_last_byte = content < 128
    positions = np.flatnonzero(np.roll(is_last_byte, 1))
    values = np.zeros(len(positions), np.int64)
    pending_indices = np.arange(len(positions))
    shift = 0
    while len(positions):
        values[pending_indices] |= (content[positions] & 127).astype(np.int64) << shift
        has_more = ~is_last_byte[positions]
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] + 1
        shift = shift + 7
    counts = list_sums(is_last_byte, offsets)
    return (
        np.delete(values, sizes_to_offsets(counts)[:-1]).reshape(-1, num_columns),
        (counts - 1) // num_columns,
    )

"""Conversions between Spark array columns in Arrow format and NumPy matrices.

Spark reads, writes and transfers arrays element by element. To avoid that overhead, frequently read
vectors can be *packed* into one binary value each: a NumPy type code followed by the elements.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert equal-length, null-free vectors (lists or packed) to a matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        vectors = _unpack_vectors(vectors)
    values = vectors.flatten()
    if vectors.null_count or values.null_count:
        raise ValueError("a vector is null or holds a null")
    lengths = np.diff(vectors.offsets.to_numpy())
    if width is None:
        width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError(
            f"expected {width} values per vector, got {lengths[lengths != width][0]}"
        )
    return values.to_numpy().reshape(len(vectors), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def downcast_integers(matrix: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest signed dtype that fits; leave other dtypes as is."""
    if matrix.dtype.kind != "i":
        return matrix
    magnitude = max(-int(matrix.min()), int(matrix.max()) + 1)
    return matrix.astype(np.min_scalar_type(-magnitude))


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Losslessly pack each row of a non-empty matrix into a binary value."""
    fits_uint8 = matrix.dtype.kind == "i" and 0 <= matrix.min() and matrix.max() <= 255
    matrix = np.ascontiguousarray(
        matrix.astype(np.uint8) if fits_uint8 else downcast_integers(matrix)
    )
    rows = np.insert(matrix.view(np.uint8), 0, ord(matrix.dtype.char), axis=1)
    packed = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return packed.cast(pa.binary())


def compress_arrays(arrays: object, codec: str = "zstd") -> bytes:
    """Pickle and compress arrays into a single value for a binary column."""
    serialized = pickle.dumps(arrays, protocol=5)
    return len(serialized).to_bytes(8) + pa.compress(serialized, codec, asbytes=True)


def decompressed(value: pa.BinaryScalar, codec: str = "zstd") -> Any:
    """Decompress and unpickle a value produced by ``compress_arrays``."""
    buffer = value.as_buffer()
    return pickle.loads(pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), codec))


class DerivedColumn(NamedTuple):
    """A column's SQL type and a function that computes one value per row of a feature matrix."""

    sql_type: str
    compute: Callable[[np.ndarray], pa.Array]


def replace_features(df: DataFrame, columns: Mapping[str, DerivedColumn]) -> DataFrame:
    """Replace null-free ``features`` with derived columns, computed per Arrow batch.

    Uses ``mapInArrow`` because, with a scalar UDF, Spark would handle each pass-through column of
    a wide table individually.
    """
    passthrough_schema = df.drop("features").schema
    derived_schema = StructType.fromDDL(
        ", ".join(f"{name} {col.sql_type}" for name, col in columns.items())
    )

    def derive_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = to_matrix(batch["features"])
            values = {name: col.compute(features) for name, col in columns.items()}
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | values
            )

    return df.mapInArrow(
        derive_columns, StructType([*passthrough_schema, *derived_schema])
    )


def pack_complete_rows(df: DataFrame) -> DataFrame:
    """Pack ``features``, dropping rows where the array is null or contains a null."""
    passthrough_schema = df.drop("features").schema

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["features"]
            null_indices = (
                pc.indices_nonzero(vectors.flatten().is_null())
                .to_numpy()
                .astype(np.int64)
            )
            end_offsets = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())
            is_complete = vectors.is_valid().to_numpy(zero_copy_only=False)
            is_complete[np.searchsorted(end_offsets, null_indices, side="right")] = (
                False
            )
            if is_complete.any():
                rows = batch if is_complete.all() else batch.filter(is_complete)
                features = to_packed(to_matrix(rows["features"]))
                yield rows.select(passthrough_schema.names).append_column(
                    "features", features
                )

    return df.mapInArrow(
        pack_batches, StructType([*passthrough_schema]).add("features", BinaryType())
    )


def unpack(df: DataFrame) -> DataFrame:
    """Unpack binary ``features`` into arrays of doubles; leave an array column unchanged."""
    if not isinstance(df.schema["features"].dataType, BinaryType):
        return df
    array_col = DerivedColumn(
        "array<double>", lambda features: to_lists(features.astype(np.float64))
    )
    return replace_features(df, {"features": array_col})


def _unpack_vectors(packed: pa.Array) -> pa.ListArray:
    """Decode packed vectors into lists, promoting their elements to a common dtype."""
    if packed.null_count:
        raise ValueError("a vector is null or holds a null")
    chunks = [
        np.frombuffer(b"".join(rows), np.uint8)
        .reshape(-1, size)[:, 1:]
        .view(chr(type_code))
        for (type_code, size), rows in groupby(
            packed.to_pylist(), lambda row: (row[0], len(row))
        )
    ]
    return to_lists(np.concatenate(chunks) if chunks else np.empty((0, 0)))

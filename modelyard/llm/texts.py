"""Utilities for processing text in blocks. Words are delimited by ASCII whitespace."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    list_sums,
    mix,
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 2 * 2**20


def text_or_empty(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    new_columns = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(new_columns).drop(temp_col)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes`` plus one text, to bound memory usage.

    Afterwards, release Arrow's unused memory to the OS, since an idle worker would retain it.
    """
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(is_run_start(starts // block_bytes)).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*block_starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the size of ``text``, which must be non-null."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], block_bytes)
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of whole texts and any extra columns.

    Null texts are passed as empty strings.
    """

    def apply_by_block(*columns: pa.Array) -> pa.Array:
        slices = iter_block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply_by_block, return_type)(text_or_empty(text), *extra_cols)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


@dataclass(frozen=True)
class Words:
    """The flattened words of a block of texts, dictionary-encoded with a block-local vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, offset in ``codes`` and hash of each ``length``-word window.

        Windows never cross a text boundary.
        """
        counts = np.maximum(self.sizes - length + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        hashes = hash_texts(self.vocabulary)[self.codes]
        hashed_length = 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = mix(hashes[:-step], hashes[step:])
            hashed_length = hashed_length + step
        return parent_indices(counts), starts, hashes[starts]


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    sizes = list_sums(is_word, token_lists.offsets.to_numpy())
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
    )


@dataclass(frozen=True)
class Lines:
    """The flattened non-blank lines of a block of texts.

    ``numbers`` holds each line's zero-based line number within its text, counting blank lines.
    """

    texts: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def repeats(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        keys = parent_indices(np.diff(self.offsets)) * len(codes) + codes
        is_duplicate = np.ones(len(codes), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate


def split_lines(texts: pa.Array) -> Lines:
    """Split non-null texts on line feeds, dropping blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    line_numbers = concat_ranges(0, np.diff(offsets))[has_word].astype(np.int32)
    return Lines(
        lines.filter(has_word),
        line_numbers,
        sizes_to_offsets(list_sums(has_word, offsets)),
    )

"""Generates candidate pairs of text tiles for substring deduplication.

Matching every text against every part of a corpus takes quadratic time. Texts are therefore split
into tiles: tile t holds the windows that start between word ``t * TILE_WINDOWS`` and the start of
the next tile. A tile is routed to an earlier one if the two share a window hash. Routes are only
candidates: they neither guarantee a match nor give its position or length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import is_run_start
from modelyard.llm.parcels import partition_by_target, pack_all, unpack_all
from modelyard.llm.texts import iter_row_blocks, split_words

TILE_WINDOWS = 128
TEXT_BYTES_PER_BUCKET = 8 * 2**20

_BLOCK_BYTES = 4 * 2**20
_ROUTE_COLUMNS = ("id", "tile", "source_id", "source_tile")


def route_tiles(corpus: DataFrame, window: int) -> DataFrame:
    """Return ``(id, tile, source_id, source_tile)`` routes for a corpus of ``(id, text)`` rows.

    Every duplicate window has a route from its tile to a tile containing an earlier occurrence.
    Each block of texts is deduplicated map-side and emits each hash once. This limits skew: even a
    passage found in a third of all documents is sent to its bucket only once per block.
    """
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    buckets = max(cores, -(-text_bytes // TEXT_BYTES_PER_BUCKET))
    # Sort so a retried task forms the same blocks, as some buckets have read its first attempt.
    hashed = corpus.sortWithinPartitions("id", "text").mapInArrow(
        partial(_hash_windows, window=window, buckets=buckets),
        "bucket long, windows binary, routes binary",
    )
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return hashed.groupBy("bucket").applyInArrow(_route_bucket, schema).distinct()


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        text_indices, starts, hashes = words.windows(window)
        ids = block["id"].to_numpy()[text_indices]
        tiles = (starts - words.offsets[text_indices]) // TILE_WINDOWS
        duplicates, routes = _find_repeats(hashes, ids, tiles)
        hashes, ids, tiles = (
            np.delete(column, duplicates) for column in (hashes, ids, tiles)
        )
        hashes, bucket_ids = np.divmod(hashes, np.uint64(buckets))
        if partitions := partition_by_target(bucket_ids):
            route_offsets = (
                np.arange(len(partitions) + 1) * routes.shape[1] // len(partitions)
            )
            yield pa.record_batch(
                {
                    "bucket": partitions.targets,
                    "windows": partitions.pack(hashes, ids, tiles),
                    "routes": pack_all(route_offsets, *routes),
                }
            )


def _route_bucket(parcels: pa.Table) -> pa.Table:
    _, cross_block_routes = _find_repeats(*unpack_all(parcels["windows"])[0])
    local_routes = np.stack(unpack_all(parcels["routes"])[0])
    return pa.table(
        list(np.concatenate([cross_block_routes, local_routes], axis=1)), _ROUTE_COLUMNS
    )


def _find_repeats(
    hashes: np.ndarray, ids: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate windows (by hash) and routes to their first occurrences."""
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    non_unique = order[~(is_first & np.roll(is_first, -1))]
    non_unique = non_unique[
        np.lexsort((tiles[non_unique], ids[non_unique], hashes[non_unique]))
    ]
    is_first = is_run_start(hashes[non_unique])
    duplicates = non_unique[~is_first]
    sources = non_unique[is_first][np.cumsum(is_first) - 1][~is_first]
    text_order = np.argsort(duplicates)
    duplicates = duplicates[text_order]
    sources = sources[text_order]
    routes = np.stack(
        [ids[duplicates], tiles[duplicates], ids[sources], tiles[sources]]
    )
    return duplicates, routes

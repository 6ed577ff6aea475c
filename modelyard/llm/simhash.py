"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is stored with its Hamming distances to a fixed set of pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their distance. This prunes pairs without comparing them; the remaining ones are verified.

A single table for the whole corpus would still have to consider all pairs, so it is split into
buckets of fingerprints that match on a subset of bits, chosen so every close pair shares a bucket.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import parent_indices
from modelyard.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from modelyard.llm.staging import stage
from modelyard.llm.texts import map_texts, temp_column_name, utf8_bytes
from modelyard.sources.storage import Folder, scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_PIVOTS = 32
MAX_BUCKET_SIZE = 1024
HASH_SEED = 42

_DUPLICATE_SALT_BUCKETS = 1024
_SHINGLES_PER_BATCH = 2**16
_MEMBERS_PER_BATCH = 2**18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle. Null
    texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in encoded], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def near_duplicate_groups(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's integer ``key``, its ``fingerprint`` and its group's ``component_id``.

    See ``simhash`` for short or null texts, and ``group_fingerprints`` for grouping and for null or
    duplicate keys. Other columns are neither read nor returned.
    """
    fingerprints = documents.select(
        key, simhash(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, key=key, max_distance=max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum key in each near-duplicate group, preserving all columns.

    At most one row per key is kept: the one with the minimum text. Rows with null keys are dropped.
    """
    groups = near_duplicate_groups(
        documents,
        key=key,
        text=text,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    min_keys = groups.filter(F.col(key) == F.col("component_id")).select(key)
    row_col = temp_column_name()
    min_row = F.min_by(F.struct(documents["*"]), F.struct(text)).alias(row_col)
    return (
        documents.join(min_keys, key, "semi")
        .groupBy(key)
        .agg(min_row)
        .select(f"{row_col}.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    *,
    key: str = "doc_id",
    max_distance: int = MAX_DISTANCE,
    pivots: int = NUM_PIVOTS,
    max_cell: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``, the minimum key in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. All rows are
    returned, including duplicates. A row with a null key adds no edges; it gets the component of an
    identical fingerprint, or null. ``pivots`` and ``max_cell`` affect performance, not the result.
    """
    if not 0 <= max_distance <= 8 or pivots < 1 or max_cell < 2**max_distance:
        raise ValueError(
            "needs 0 <= max_distance <= 8, a pivot, and max_cell >= 2**max_distance"
        )
    salt = F.pmod(F.hash(key), F.lit(_DUPLICATE_SALT_BUCKETS))
    salted = fingerprints.select(key, "fingerprint", salt).toDF(
        "id", "fingerprint", "salt"
    )
    with scratch_folder(fingerprints.sparkSession) as scratch:
        rows = stage(salted, scratch)
        distinct = rows.groupBy("fingerprint").agg(
            F.min("id").cast("long").alias("node"), F.collect_set("salt").alias("salts")
        )
        nodes = stage(distinct.dropna(subset=["fingerprint", "node"]), scratch)
        distances = stage(
            nodes.select("fingerprint", "node", _pivot_distances(pivots)), scratch
        )
        buckets = _build_candidate_buckets(distances, max_distance, max_cell, scratch)
        edges = buckets.mapInArrow(
            partial(_emit_bucket_edges, max_distance=max_distance), EDGE_SCHEMA
        )
        groups = nodes.join(
            connected_components(edges, scratch), "node", "left"
        ).select(
            "fingerprint",
            F.explode("salts").alias("salt"),
            F.coalesce("root", "node").alias("component_id"),
        )
        members = rows.join(groups.hint("merge"), ["fingerprint", "salt"], "left")
        return stage(
            members.select(F.col("id").alias(key), "fingerprint", "component_id")
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * counts > len(hashes)).tobytes(), "little", signed=True
    )


def _pivot_distances(n_pivots: int) -> Column:
    """Compute a fingerprint's Hamming distance to each pivot, packed as one byte per pivot."""
    rng = random.Random(HASH_SEED)
    pivots = F.array(*(F.lit(rng.getrandbits(64) - 2**63) for _ in range(n_pivots)))
    distances = F.transform(
        pivots,
        lambda pivot: F.char(F.bit_count(pivot.bitwiseXOR(F.col("fingerprint")))),
    )
    return F.array_join(distances, "").cast("binary").alias("distances")


def _build_candidate_buckets(
    distances: DataFrame, max_distance: int, max_cell: int, scratch: Folder
) -> DataFrame:
    """Group rows into buckets of 2 to ``max_cell`` members so every close pair shares a bucket.

    If the bits are split into ``max_distance + n`` bands, a close pair matches on at least ``n``
    whole bands. The initial buckets fix two bands. An oversized bucket splits its free bits again
    and fixes one more band until it is small enough. This terminates because a bucket with f free
    bits has at most 2**f members.
    """
    bucket_key = ["fixed", "bits"]
    pending, n_fixed, completed = (
        distances.withColumn("fixed", F.lit(0).cast("long")),
        2,
        [],
    )
    while True:
        bucketed = pending.withColumn(
            "hands", _build_band_masks(max_distance + n_fixed)
        )
        combos = combinations(
            (F.col("hands")[i] for i in range(max_distance + n_fixed)), n_fixed
        )
        masks = F.array(*(sum(combo, F.col("fixed")) for combo in combos))
        bucketed = bucketed.withColumn("fixed", F.explode(masks)).drop("hands")
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("fixed"))
        )
        bucket_sizes = bucketed.groupBy(bucket_key).count()
        oversized = stage(
            bucket_sizes.filter(F.col("count") > max_cell).select(bucket_key), scratch
        )
        if oversized.isEmpty():
            break
        completed.append(stage(bucketed.join(oversized, bucket_key, "anti"), scratch))
        pending, n_fixed = (
            stage(bucketed.join(oversized, bucket_key, "semi"), scratch),
            1,
        )
    members = F.collect_list(F.struct("distances", "fingerprint", "node"))
    grouped = reduce(DataFrame.unionByName, completed, bucketed).groupBy(bucket_key)
    buckets = grouped.agg(F.sort_array(members).alias("members"))
    return buckets.filter(F.size("members") > 1).select("members")


def _build_band_masks(n_bands: int) -> Column:
    """Build one bitmask per band, assigning the bits not set in ``fixed`` round-robin."""

    def assign_bit(masks: Column, bit: Column) -> Column:
        return F.array(*(masks[i] for i in range(1, n_bands)), masks[0].bitwiseOR(bit))

    bits = F.lit(np.left_shift(1, np.arange(64, dtype=np.int64)))
    free_bits = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("fixed")) == 0)
    return F.aggregate(
        free_bits, F.array_repeat(F.lit(0).cast("long"), n_bands), assign_bit
    )


def _emit_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        step = max(
            1,
            _MEMBERS_PER_BATCH
            // int(buckets.value_lengths().to_numpy().max(initial=1)),
        )
        for start in range(0, len(buckets), step):
            yield contract_edges(
                *_find_close_pairs(buckets[start : start + step], max_distance)
            )


def _find_close_pairs(buckets: pa.ListArray, max_distance: int) -> np.ndarray:
    """Find node pairs within ``max_distance`` bits by scanning all buckets at once.

    Each bucket must be sorted by distance to the first pivot.
    """
    members = buckets.flatten()
    bucket_ids = parent_indices(buckets.value_lengths().to_numpy())
    table = (
        utf8_bytes(members.field("distances"))[0]
        .view(np.int8)
        .reshape(len(members), -1)
    )
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    sort_keys = np.append(bucket_ids * 128 + table[:, 0], np.iinfo(np.int64).max)
    rows = np.arange(len(members))
    lag = 1
    pairs = [np.empty((2, 0), np.int64)]
    while len(rows := rows[sort_keys[rows + lag] - sort_keys[rows] <= max_distance]):
        candidates = rows[
            np.abs(table[rows] - table[rows + lag]).max(axis=1) <= max_distance
        ]
        distance = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + lag]
        )
        matches = candidates[distance <= max_distance]
        pairs.append(np.stack([matches, matches + lag]))
        lag += 1
    return members.field("node").to_numpy()[np.concatenate(pairs, axis=1)]

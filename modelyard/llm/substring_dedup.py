"""Deduplicates repeated passages in a corpus using suffix automata built over reference shards.

1. ``tile_routing`` finds the tiles of text that other tiles may duplicate. These form the reference
   set, which is split into shards of bounded size, each indexed by its own suffix automaton.
2. Routed tiles probe those automata to compute matching statistics. A match is flagged as a
   duplicate if it reaches the length threshold and first occurs earlier in the corpus.
3. Flagged words are merged into maximal spans and removed from the text.

The reference set grows with the corpus, so only the most frequently probed automata are broadcast,
up to a limit on their measured size. Tiles that repeat a common passage are thus matched map-side.
The other shards are cogrouped with their tiles in a shuffle, with the same automaton and result.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    merge_spans,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from modelyard.llm.parcels import partition_by_target
from modelyard.llm.staging import stage
from modelyard.llm.suffix_automaton import SuffixAutomaton
from modelyard.llm.texts import (
    map_texts,
    temp_column_name,
    split_words,
    text_or_empty,
    with_fields,
)
from modelyard.llm.tile_routing import TILE_WINDOWS, route_tiles
from modelyard.sources.storage import Folder, scratch_folder

MIN_WORDS = 20
SHARD_TILES = 1000
BROADCAST_BYTES = 64 * 2**20
PROBES_PER_TASK = 20_000

_NEIGHBOURS_PER_SHARD = 32
_AUTOMATON_BYTES_PER_WORD = 16
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_SCHEMA = "id long, content long, start long, end long"
_INDEX_SCHEMA = "shard long, automaton binary, ids array<long>, starts array<long>, sizes array<long>"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    report: bool = True,
    shard_tiles: int = SHARD_TILES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` or more words that also starts at an earlier position.

    Positions are ordered by integer ``key``, then by offset within the text. Sequences are compared
    word for word against the original input. All rows and columns are preserved, with ``text``
    deduplicated. Each word is removed with its trailing whitespace; the rest is unchanged. With
    ``report``, adds or overwrites the columns ``n_words``, ``n_removed`` and ``removed_spans``
    (half-open, zero-based word offsets).

    A null text stays null and has no words. Rows with a null key are excluded from matching: they
    are neither modified nor used as a reference. Duplicate rows count as one document and produce
    identical output. ``shard_tiles`` and ``broadcast_bytes`` affect performance only. A collision
    of 64-bit window hashes could misroute a window, but never remove a word incorrectly.
    """
    if min_words < 1 or shard_tiles < 1:
        raise ValueError("min_words and shard_tiles must be positive")
    corpus = (
        documents.select(F.col(key).cast("long"), text_or_empty(text))
        .toDF("id", "text")
        .dropna()
    )
    join_key_col = temp_column_name()
    spans_col = temp_column_name()
    result_col = temp_column_name()
    with scratch_folder(documents.sparkSession) as scratch:
        routes = stage(route_tiles(corpus, min_words), scratch)
        tiles = stage(
            _split_into_tiles(corpus, routes, min_words, shard_tiles), scratch
        )
        matches = _find_repeated_spans(
            tiles, min_words, shard_tiles, broadcast_bytes, scratch
        )
        matches_by_doc = matches.groupBy(F.struct("id", "content").alias(join_key_col))
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        doc_spans = stage(matches_by_doc.agg(sorted_spans.alias(spans_col)))
    join_key = F.struct(F.col(key).cast("long").alias("id"), _content_hash(text))
    result = documents.withColumn(join_key_col, join_key).join(
        doc_spans, join_key_col, "left"
    )
    result = result.withColumn(
        result_col,
        map_texts(_remove_spans, _DEDUP_RESULT_SCHEMA, text, F.col(spans_col)),
    )
    result = result.withColumn(
        text, F.when(F.col(text).isNotNull(), F.col(result_col)["text"])
    )
    if report:
        result = with_fields(result, F.col(result_col).dropFields("text"))
    return result.drop(join_key_col, spans_col, result_col)


def _content_hash(text: str) -> Column:
    return F.xxhash64(text_or_empty(text)).alias("content")


def _split_into_tiles(
    corpus: DataFrame, routes: DataFrame, window: int, shard_tiles: int
) -> DataFrame:
    """Return each tile's words, once per shard in which it is a reference or a probe."""
    n_shards = max(
        1,
        -(-routes.select("source_id", "source_tile").distinct().count() // shard_tiles),
    )
    tile_group = F.floor(F.col("source_tile") / min(shard_tiles, _NEIGHBOURS_PER_SHARD))
    shard = F.pmod(F.xxhash64("source_id", tile_group), F.lit(n_shards))
    probes = routes.select("id", "tile", shard, F.lit(False))
    reference = routes.select("source_id", "source_tile", shard, F.lit(True))
    assignments = (
        probes.union(reference).toDF("id", "tile", "shard", "is_reference").distinct()
    )
    doc_assignments = assignments.groupBy("id").agg(
        F.collect_list(F.struct(assignments.columns[1:])).alias("uses")
    )
    extract_fn = partial(_tile_texts, window=window)
    tile_words = map_texts(extract_fn, "array<string>", "text", F.col("uses.tile"))
    return (
        corpus.join(doc_assignments, "id")
        .select("id", _content_hash("text"), "uses", tile_words.alias("words"))
        .select("id", "content", F.inline_outer(F.arrays_zip("uses", "words")))
        .select("id", "content", "uses.*", "words")
    )


def _tile_texts(texts: pa.Array, tiles: pa.Array, window: int) -> pa.Array:
    def extract_tiles(text: bytes, tile_indices: list[int]) -> list[bytes]:
        words = text.split()
        starts = (tile_idx * TILE_WINDOWS for tile_idx in tile_indices)
        return [
            b" ".join(words[start : start + TILE_WINDOWS + window - 1])
            for start in starts
        ]

    tile_texts = map(
        extract_tiles, texts.cast(pa.large_binary()).to_pylist(), tiles.to_pylist()
    )
    return pa.array(tile_texts, pa.list_(texts.type))


def _find_repeated_spans(
    tiles: DataFrame,
    window: int,
    shard_tiles: int,
    broadcast_bytes: int,
    scratch: Folder,
) -> DataFrame:
    """Find the spans of all probe tiles that have an earlier occurrence in their shard."""
    reference = tiles.filter("is_reference")
    probes = tiles.filter("not is_reference")
    probe_counts = stage(probes.groupBy("shard").count(), scratch)
    expected_bytes = shard_tiles * (TILE_WINDOWS + window) * _AUTOMATON_BYTES_PER_WORD
    hot_shards = probe_counts.orderBy(F.desc("count"), "shard").take(
        broadcast_bytes // expected_bytes
    )
    indexes = _collect_indexes(
        reference, [row.shard for row in hot_shards], broadcast_bytes, scratch
    )
    broadcast_indexes = tiles.sparkSession.sparkContext.broadcast(indexes)
    is_broadcast = F.col("shard").isin(list(indexes))
    local_probes = probes.filter(is_broadcast).sortWithinPartitions("shard")
    matches = local_probes.mapInArrow(
        partial(_probe_broadcast_indexes, shared=broadcast_indexes, window=window),
        _MATCH_SCHEMA,
    )

    salt_counts = probe_counts.select(
        "shard", F.ceil(F.col("count") / PROBES_PER_TASK).alias("salts")
    )
    salted_reference = reference.filter(~is_broadcast).join(salt_counts, "shard")
    salted_reference = salted_reference.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted_probes = probes.filter(~is_broadcast).join(salt_counts, "shard")
    salted_probes = salted_probes.withColumn(
        "salt", F.pmod(F.xxhash64("id", "tile"), F.col("salts"))
    )

    def probe_cogroup(passages: pa.Table, probe_tiles: pa.Table) -> pa.Table:
        return pa.table(
            _probe_index(_build_index(passages).to_pylist()[0], probe_tiles, window)
        )

    sides = (
        side.toDF(*side.columns).groupBy("shard", "salt")
        for side in (salted_reference, salted_probes)
    )
    return matches.union(
        next(sides).cogroup(next(sides)).applyInArrow(probe_cogroup, _MATCH_SCHEMA)
    )


def _collect_indexes(
    reference: DataFrame, shards: list[int], max_bytes: int, scratch: Folder
) -> dict[int, dict]:
    """Build the shards' automata on the executors and collect as many as fit in ``max_bytes``."""
    cores = reference.sparkSession.sparkContext.defaultParallelism
    selected_tiles = reference.filter(F.col("shard").isin(shards)).repartition(
        4 * cores, "shard"
    )
    indexes = stage(
        selected_tiles.groupBy("shard").applyInArrow(_build_index, _INDEX_SCHEMA),
        scratch,
    )
    sizes = dict(
        indexes.select("shard", F.length("automaton") + 24 * F.size("ids")).collect()
    )
    broadcast_shards = shards[
        : np.count_nonzero(np.cumsum([sizes[shard] for shard in shards]) <= max_bytes)
    ]
    rows = indexes.filter(F.col("shard").isin(broadcast_shards)).toLocalIterator()
    return {row.shard: row.asDict() for row in rows}


def _build_index(passages: pa.Table) -> pa.Table:
    """Build a shard's automaton over its tiles in corpus order, recording each tile's position."""
    passages = passages.sort_by([("id", "ascending"), ("tile", "ascending")])
    words = split_words(passages["words"].combine_chunks())
    index = {
        "shard": passages["shard"][0].as_py(),
        "automaton": SuffixAutomaton.build(words).to_parcel(),
        "ids": passages["id"].to_numpy(),
        "starts": passages["tile"].to_numpy() * TILE_WINDOWS,
        "sizes": words.sizes,
    }
    return pa.Table.from_pylist([index])


def _probe_broadcast_indexes(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, rows in partition_by_target(batch["shard"].to_numpy()):
            yield _probe_index(shared.value[shard], pa.table(batch.take(rows)), window)


def _probe_index(index: dict, tiles: pa.Table, window: int) -> pa.RecordBatch:
    """Return the maximal spans of each tile whose windows first occur earlier in the shard."""
    words = split_words(tiles["words"].combine_chunks())
    automaton = SuffixAutomaton.from_parcel(index["automaton"])
    lengths, first_ends = automaton.matching_statistics(words, window)
    is_full_match = lengths == window
    rows = parent_indices(words.sizes)[is_full_match]
    sources = first_ends[is_full_match]
    ids = tiles["id"].to_numpy()[rows]
    ends = concat_ranges(tiles["tile"].to_numpy() * TILE_WINDOWS, words.sizes)[
        is_full_match
    ]
    source_ids = np.repeat(index["ids"], index["sizes"])[sources]
    source_ends = concat_ranges(np.array(index["starts"]), np.array(index["sizes"]))[
        sources
    ]
    is_duplicate = (source_ids < ids) | ((source_ids == ids) & (source_ends < ends))
    rows = rows[is_duplicate]
    ids = ids[is_duplicate]
    ends = ends[is_duplicate] + 1
    is_span_start = is_run_start(rows, ends - np.arange(len(ends)))
    spans = {
        "start": ends[is_span_start] - window,
        "end": ends[np.roll(is_span_start, -1)],
    }
    content_hashes = tiles["content"].to_numpy()[rows[is_span_start]]
    return pa.record_batch(
        {"id": ids[is_span_start], "content": content_hashes, **spans}
    )


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict] | None) -> tuple:
        if not spans:
            return text, len(text.split()), 0, []
        starts, ends = merge_spans(
            *np.array([(span["start"], span["end"]) for span in spans]).T
        )
        words = _WORD_AND_WHITESPACE.findall(text)
        retained = (
            b"".join(words[a:b]) for a, b in zip([0, *ends], [*starts, len(words)])
        )
        indent = text[: len(text) - len(text.lstrip())]
        return (
            indent + b"".join(retained),
            len(words),
            (ends - starts).sum(),
            list(zip(starts, ends)),
        )

    count_fields = [("n_words", pa.int64()), ("n_removed", pa.int64())]
    result_type = pa.struct(
        [("text", texts.type), *count_fields, ("removed_spans", pa.list_(_SPAN_TYPE))]
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(map(remove_from_text, encoded, matches.to_pylist()), result_type)

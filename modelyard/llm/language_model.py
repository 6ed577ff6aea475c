"""Score documents with an n-gram language model stored in distributed Elias-Fano tries.

The model uses interpolated absolute discounting with add-one smoothed unigrams as the base case.
With counts c, discount D and T(h) the number of distinct words seen after context h:

    P(w | h) = max(c(h w) - D, 0) / c(h)  +  D T(h) / c(h) * P(w | h without its first word)

No n-grams are pruned, so the model is about as large as the training corpus and is never collected
on one node. Contexts are hash-partitioned into shards. Each shard is an ``ngram_trie`` with a
quantised discounted probability per n-gram and back-off weight per context. Each block of documents
sends its distinct n-grams to their shards and receives two bytes per n-gram. To handle skew,
contexts too common for one shard have c(h) and T(h) precomputed and their n-grams distributed
across all shards. Scores are independent of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    distinct_rows,
    list_sums,
    mix,
    sizes_to_offsets,
    is_run_start,
)
from modelyard.llm.ngram_trie import PROBABILITIES, build_trie, mmap_trie, quantise
from modelyard.llm.parcels import Partitioning, partition_by_target, unpack_all
from modelyard.llm.staging import stage
from modelyard.llm.texts import text_or_empty
from modelyard.llm.vocabulary import (
    UNKNOWN_ID,
    TokenBlock,
    Vocabulary,
    encode_corpus,
    read_blocks,
)
from modelyard.sources.storage import Folder, scratch_folder

NGRAM_ORDER = 3
DISCOUNT = 0.9
SHARD_TOKENS = 1_000_000
MAX_COMMON_CONTEXTS = 1_000_000

_SHARD_KEYS = ["order", "shard"]
_REQUEST_SCHEMA = "order long, shard long, block long, grams binary"
_CONTEXT_COUNT_SCHEMA = "context long, total long, followers long"
_RESPONSE_SCHEMA = "order long, shard long, block long, codes binary"
_SCORE_SCHEMA = "id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
_LOOKUPS_PER_BATCH = 2**15


@dataclass(frozen=True)
class ModelLayout:
    """Model settings. ``common`` holds ``context``, ``total`` and ``followers`` per common context."""

    order: int
    discount: float
    shards: int
    common: dict[str, np.ndarray]

    def find_common(self, context_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the context hashes found in ``common``, and their indices there."""
        matches = pc.index_in(context_hashes, pa.array(self.common["context"]))
        indices = matches.fill_null(-1).to_numpy()
        return indices >= 0, indices[indices >= 0]

    def shard_of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return each n-gram's shard by context hash, salted with the last word for common contexts."""
        hashes = _context_hashes(ngrams)
        is_common, _ = self.find_common(hashes)
        hashes[is_common] = mix(hashes[is_common], ngrams[-1][is_common]).view(np.int64)
        return hashes % self.shards


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``tries`` has one (``order``, ``shard``, ``trie``) row per shard."""

    vocabulary: Vocabulary
    layout: ModelLayout
    tries: DataFrame


def fit_language_model(
    documents: DataFrame,
    *,
    text: str = "text",
    order: int = NGRAM_ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Learn from every whole text, and keep the model as tables under ``spark.checkpoint.dir``.

    A null text is empty, which is one token. Repeated rows count as often as they occur.
    """
    corpus = _select_corpus(documents, F.lit(None), text, F.lit(True))
    with scratch_folder(documents.sparkSession) as scratch:
        blocks, vocabulary = encode_corpus(corpus, scratch)
        layout = _plan_layout(blocks, order, discount, shard_tokens, scratch)

        def build_shard(requests: pa.Table) -> pa.Table:
            ngrams, counts, _ = _merge_requests(requests)
            return requests.select(_SHARD_KEYS)[:1].append_column(
                "trie", [[_build_smoothed_trie(ngrams, counts, layout)]]
            )

        tries = _build_requests(blocks, layout).applyInArrow(
            build_shard, "order long, shard long, trie binary"
        )
        persisted_vocabulary = replace(vocabulary, table=stage(vocabulary.table))
        return LanguageModel(persisted_vocabulary, layout, stage(tries))


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each full text with a fitted model. The output schema matches ``fit_and_score``."""
    corpus = _select_corpus(documents, F.col(key), text, F.lit(False))
    with scratch_folder(documents.sparkSession) as scratch:
        blocks, _ = encode_corpus(corpus, scratch, model.vocabulary)
        layout = model.layout
        mount_point = _mount_point(scratch)
        # If the corpus exceeds the training set, spread each shard's requests across trie replicas.
        num_replicas = 1 + _count_tokens(blocks) // (layout.shards * SHARD_TOKENS)
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        tries = model.tries.withColumn("copy", replica_id).groupBy(*_SHARD_KEYS, "copy")

        def serve_shard(requests: pa.Table, trie_rows: pa.Table) -> pa.Table:
            return _serve_requests(
                requests, layout, mount_point, *trie_rows["trie"].to_pylist()
            )

        responses = (
            _build_requests(blocks, layout, num_replicas)
            .cogroup(tries)
            .applyInArrow(serve_shard, _RESPONSE_SCHEMA)
        )
        return _score_documents(
            blocks, stage(responses, scratch), model.vocabulary, layout, key
        )


def fit_and_score(
    documents: DataFrame,
    training: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    order: int = NGRAM_ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Fit on rows where ``training`` is true and score all rows, shuffling n-grams only once.

    Each output row has the integer ``key``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probability of the full text under add-one unigrams
    (``base_score``) and under the model (``score``).

    Null text is treated as empty and has only the end token. Null keys and duplicate rows are
    preserved, and duplicates count towards training. With no training rows, every score is 0.
    Other columns are dropped.
    """
    corpus = _select_corpus(documents, F.col(key), text, training)
    with scratch_folder(documents.sparkSession) as scratch:
        blocks, vocabulary = encode_corpus(corpus, scratch)
        layout = _plan_layout(blocks, order, discount, shard_tokens, scratch)
        mount_point = _mount_point(scratch)
        responses = _build_requests(blocks, layout).applyInArrow(
            lambda requests: _serve_requests(requests, layout, mount_point),
            _RESPONSE_SCHEMA,
        )
        return _score_documents(
            blocks, stage(responses, scratch), vocabulary, layout, key
        )


def _select_corpus(
    documents: DataFrame, key: Column, text: str, training: Column
) -> DataFrame:
    columns = key.cast("long"), text_or_empty(text), F.coalesce(training, F.lit(False))
    return documents.select(*columns).toDF("id", "text", "training")


def _mount_point(folder: Folder) -> str | None:
    """Return the shared folder's local filesystem path, or None for remote storage."""
    location = urlparse(folder.path)
    return location.path if location.scheme == "file" else None


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _plan_layout(
    blocks: DataFrame, order: int, discount: float, shard_tokens: int, scratch: Folder
) -> ModelLayout:
    """Choose the shard count and compute statistics for common contexts (a bounded number per order)."""
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    num_tokens = _count_tokens(blocks)
    common_above = max(shard_tokens // 2, num_tokens // MAX_COMMON_CONTEXTS)
    num_shards = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        -(-num_tokens // shard_tokens),
    )
    candidates = blocks.mapInArrow(
        partial(
            _emit_common_context_candidates,
            highest=order,
            common_above=common_above,
            shards=num_shards,
        ),
        "shard long, grams binary",
    )
    partial_counts = candidates.groupBy("shard").applyInArrow(
        _count_contexts, _CONTEXT_COUNT_SCHEMA
    )
    totals = (
        partial_counts.groupBy("context")
        .sum("total", "followers")
        .toDF(*partial_counts.columns)
    )
    common_contexts = stage(
        totals.filter(F.col("total") > common_above), scratch
    ).toArrow()
    context_stats = {
        name: common_contexts[name].to_numpy() for name in common_contexts.column_names
    }
    return ModelLayout(order, discount, num_shards, context_stats)


def _emit_common_context_candidates(
    batches: Iterator[pa.RecordBatch], highest: int, common_above: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the training n-grams whose context words all have counts over ``common_above``."""
    for block in (block for batch in batches for block in read_blocks(batch)):
        for order in range(2, highest + 1):
            codes, is_candidate = block.ngrams(order), np.repeat(
                block.training, block.sizes
            )
            for column in codes[:-1]:
                is_candidate &= (block.counts > common_above)[column]
            codes = [column[is_candidate] for column in codes]
            first_indices, group_ids = distinct_rows(codes)
            ngrams = [block.word_ids[column[first_indices]] for column in codes]
            ngram_counts = np.stack(
                [_context_hashes(ngrams), ngrams[-1], np.bincount(group_ids)]
            )
            if partitioning := partition_by_target(
                mix(*ngram_counts[:2]) % np.uint64(shards)
            ):
                yield pa.record_batch(
                    {
                        "shard": partitioning.targets,
                        "grams": partitioning.pack(*ngram_counts),
                    }
                )


def _count_contexts(candidates: pa.Table) -> pa.Table:
    (hashes, word_ids, counts), _ = unpack_all(candidates["grams"])
    contexts, context_indices = np.unique(hashes, return_inverse=True)
    totals = np.bincount(context_indices, counts).astype(np.int64)
    followers = np.bincount(
        context_indices[distinct_rows([context_indices, word_ids])[0]]
    )
    return pa.table({"context": contexts, "total": totals, "followers": followers})


def _context_hashes(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(mix, ngrams[:-1], np.full(len(ngrams[0]), len(ngrams))).view(np.int64)


def _route_ngrams(
    block: TokenBlock, order: int, layout: ModelLayout
) -> tuple[list, np.ndarray, Partitioning]:
    """Return a block's distinct n-grams, each token's n-gram index, and the partitioning by shard.

    N-grams with an unknown word in their context are not routed, since no shard can contain them.
    """
    codes = block.ngrams(order)
    first_indices, token_to_ngram = distinct_rows(codes)
    ngrams = [block.word_ids[column[first_indices]] for column in codes]
    requested_indices = np.flatnonzero(
        np.all([column != UNKNOWN_ID for column in ngrams[:-1]], axis=0)
    )
    partitioning = partition_by_target(layout.shard_of(ngrams)[requested_indices])
    return (
        ngrams,
        token_to_ngram,
        replace(partitioning, items=requested_indices[partitioning.items]),
    )


def _build_requests(
    blocks: DataFrame, layout: ModelLayout, num_replicas: int = 1
) -> GroupedData:
    """Return each block's distinct n-grams and training counts, grouped by target shard and replica."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in read_blocks(batch)):
            is_training = np.repeat(block.training, block.sizes)
            for order in range(2, layout.order + 1):
                ngrams, token_to_ngram, partitioning = _route_ngrams(
                    block, order, layout
                )
                counts = np.bincount(
                    token_to_ngram[is_training], minlength=len(ngrams[0])
                )
                routing_keys = np.broadcast_arrays(
                    order, partitioning.targets, block.number
                )
                yield pa.record_batch(
                    [*map(np.copy, routing_keys), partitioning.pack(*ngrams, counts)],
                    [*_SHARD_KEYS, "block", "grams"],
                )

    requests = blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA).withColumn(
        "copy", F.pmod(F.xxhash64("block"), num_replicas)
    )
    return requests.groupBy(*_SHARD_KEYS, "copy")


def _merge_requests(
    requests: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, Partitioning]:
    """Return a shard's sorted distinct n-grams, their training counts, and their indices per request."""
    (*ngrams, counts), sizes = unpack_all(requests["grams"])
    first_indices, group_ids = distinct_rows(ngrams)
    distinct_ngrams = [column[first_indices] for column in ngrams]
    request_partitioning = Partitioning(
        np.arange(len(requests)), group_ids, sizes_to_offsets(sizes)
    )
    return distinct_ngrams, np.bincount(group_ids, counts), request_partitioning


def _build_smoothed_trie(
    ngrams: Sequence[np.ndarray], counts: np.ndarray, layout: ModelLayout
) -> bytes:
    """Build a serialised trie from sorted n-grams, excluding those not seen in training."""
    ngrams, counts = [column[counts > 0] for column in ngrams], counts[counts > 0]
    starts = np.flatnonzero(is_run_start(*ngrams[:-1]))
    offsets = np.append(starts, len(counts))
    totals = list_sums(counts, offsets)
    followers = np.diff(offsets)
    is_common, common_indices = layout.find_common(
        _context_hashes([column[starts] for column in ngrams])
    )
    totals[is_common] = layout.common["total"][common_indices]
    followers[is_common] = layout.common["followers"][common_indices]
    discounted = (counts - layout.discount) / np.repeat(totals, np.diff(offsets))
    return build_trie(ngrams, discounted, layout.discount * followers / totals)


def _serve_requests(
    requests: pa.Table,
    layout: ModelLayout,
    mount_point: str | None,
    trie_bytes: bytes = b"",
) -> pa.Table:
    """Look up a shard's requests in its stored trie, or build one from their counts if none is given."""
    responses = pa.array([], pa.binary())
    if len(requests):
        ngrams, counts, request_partitioning = _merge_requests(requests)
        trie = mmap_trie(
            trie_bytes or _build_smoothed_trie(ngrams, counts, layout), mount_point
        )
        batch_slices = (
            slice(start, start + _LOOKUPS_PER_BATCH)
            for start in range(0, len(counts), _LOOKUPS_PER_BATCH)
        )
        codes = np.hstack(
            [trie.look_up([column[rows] for column in ngrams]) for rows in batch_slices]
        )
        responses = request_partitioning.pack(*codes)
    return requests.select([*_SHARD_KEYS, "block"]).append_column("codes", responses)


def _score_documents(
    blocks: DataFrame,
    responses: DataFrame,
    vocabulary: Vocabulary,
    layout: ModelLayout,
    key: str,
) -> DataFrame:
    add_one_total = vocabulary.n_tokens + vocabulary.n_words + 1

    def score_group(block_rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            next(read_blocks(block_rows)), block_responses, layout, add_one_total
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )
    train_tokens = F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    return stage(scores).select(
        F.col("id").alias(key), "trained", *count_cols, "base_score", "score"
    )


def _score_block(
    block: TokenBlock, responses: pa.Table, layout: ModelLayout, add_one_total: int
) -> pa.Table:
    unigram_probabilities = (block.counts + 1) / add_one_total
    probabilities = unigram_probabilities[block.codes]
    common_backoff_codes = quantise(
        layout.discount * layout.common["followers"] / layout.common["total"]
    )
    for order in range(2, layout.order + 1):
        ngrams, token_to_ngram, partitioning = _route_ngrams(block, order, layout)
        if partitioning:
            payloads = responses.filter(responses["order"].to_numpy() == order).sort_by(
                "shard"
            )["codes"]
            requested_indices = partitioning.items
            discounted = np.zeros(len(ngrams[0]))
            backoff = np.ones(len(ngrams[0]))
            discounted[requested_indices], backoff[requested_indices] = (
                PROBABILITIES[codes] for codes in unpack_all(payloads)[0]
            )
            # A shard with no n-grams for a common context does not store its back-off weight.
            is_common, common_indices = layout.find_common(_context_hashes(ngrams))
            backoff[is_common] = PROBABILITIES[common_backoff_codes[common_indices]]
            probabilities = (
                discounted[token_to_ngram] + backoff[token_to_ngram] * probabilities
            )
    return pa.table(
        {
            "id": block.ids,
            "trained": block.training,
            "n_tokens": block.sizes,
            "n_known": block.per_document((block.counts > 0)[block.codes]),
            "base_score": block.per_document(
                np.log10(unigram_probabilities)[block.codes]
            ),
            "score": block.per_document(np.log10(probabilities)),
        }
    )

"""Encodes a corpus as token ids, using a vocabulary that may be too large for a single process.

Tokens are the ASCII-lowercased words, plus one ``BOUNDARY_TOKEN`` after each text. The vocabulary
is hash-partitioned into buckets. A block of texts sends each bucket one lookup request for its
distinct words, so the most frequent word costs no more than any other that occurs in every block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import list_sums, sizes_to_offsets, concat_ranges
from modelyard.llm.parcels import (
    partition_by_target,
    pack,
    pack_all,
    unpack,
    unpack_all,
)
from modelyard.llm.staging import stage
from modelyard.llm.texts import (
    hash_texts,
    list_array,
    iter_row_blocks,
    split_words,
    struct_array,
)
from modelyard.sources.storage import Folder, scratch_folder

BOUNDARY_TOKEN = "end of text"
UNKNOWN_ID = 0
TEXT_BYTES_PER_BUCKET = 32 * 2**20

_BLOCK_BYTES = 8 * 2**20
_DOCUMENT_FIELDS = "ids array<long>, training array<boolean>"
_SPLIT_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, tokens binary, asks array<struct<bucket:long,words:string,counts:binary>>"
_ENCODED_BLOCK_SCHEMA = f"block long, {_DOCUMENT_FIELDS}, n_tokens long, tokens binary"


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of ``bucket``, ``word``, ``word_id`` and ``count``; frequent words get low ids."""

    table: DataFrame
    buckets: int
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents encoded as ``codes`` into sorted ``word_ids``, with corpus ``counts``."""

    number: int
    ids: pa.Array
    training: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    word_ids: np.ndarray
    counts: np.ndarray

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return each token's n-gram as columns of codes, left-padding texts with boundary tokens."""
        positions = concat_ranges(0, self.sizes)
        boundary = self.codes[-1]
        lags = range(order - 1, 0, -1)
        context = [
            np.where(positions >= lag, np.roll(self.codes, lag), boundary)
            for lag in lags
        ]
        return [*context, self.codes]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each document."""
        return list_sums(values, sizes_to_offsets(self.sizes))


def read_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[TokenBlock]:
    """Deserialize rows of the table returned by ``encode_corpus`` into token blocks."""
    for block_id, ids, training, tokens in zip(
        rows["block"], rows["ids"], rows["training"], rows["tokens"]
    ):
        is_training = training.values.to_numpy(zero_copy_only=False)
        yield TokenBlock(
            block_id.as_py(), ids.values, is_training, *unpack(tokens.as_py())
        )


def encode_corpus(
    corpus: DataFrame, folder: Folder, vocabulary: Vocabulary | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Encode rows of ``id``, ``text`` and ``training`` as a table of token blocks in ``folder``.

    If no vocabulary is given, one is built from the training rows and also written to ``folder``.
    """
    spark = corpus.sparkSession
    if vocabulary is None:
        text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(
            spark.sparkContext.defaultParallelism, text_bytes // TEXT_BYTES_PER_BUCKET
        )
    else:
        buckets = vocabulary.buckets
    with scratch_folder(spark) as scratch:
        blocks = corpus.mapInArrow(
            partial(_split_blocks, buckets=buckets), _SPLIT_BLOCK_SCHEMA
        )
        blocks = stage(
            blocks.withColumn("block", F.monotonically_increasing_id()), scratch
        )
        requests = blocks.select("block", F.inline("asks")).groupBy("bucket")
        if vocabulary is None:
            schema = "bucket long, word string, word_id long, count long"
            vocab_df = stage(
                requests.applyInArrow(
                    lambda rows: _build_vocabulary_bucket(rows, buckets), schema
                ),
                folder,
            )
            n_tokens, n_words = vocab_df.agg(F.sum("count"), F.count("*")).first()
            vocabulary = Vocabulary(vocab_df, buckets, n_tokens or 0, n_words)
        responses = requests.cogroup(vocabulary.table.groupBy("bucket")).applyInArrow(
            _lookup_words, "block long, bucket long, answer binary"
        )
        cogrouped = (
            blocks.drop("asks").groupBy("block").cogroup(responses.groupBy("block"))
        )
        return (
            stage(
                cogrouped.applyInArrow(_remap_token_ids, _ENCODED_BLOCK_SCHEMA), folder
            ),
            vocabulary,
        )


def _split_blocks(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with token codes indexing its distinct words in request order."""
    for block in iter_row_blocks(batches, _BLOCK_BYTES):
        words = split_words(pc.ascii_lower(block["text"]))
        block_vocab = pa.concat_arrays(
            [words.vocabulary, pa.array([BOUNDARY_TOKEN], words.vocabulary.type)]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(block_vocab) - 1)
        sizes = words.sizes + 1
        is_training = np.repeat(block["training"].to_numpy(zero_copy_only=False), sizes)
        counts = np.bincount(codes[is_training], minlength=len(block_vocab))
        partitions = partition_by_target(hash_texts(block_vocab) % np.uint64(buckets))
        request_positions = np.argsort(partitions.items)
        bucket_words = list_array(
            partitions.offsets, block_vocab.take(partitions.items).cast(pa.string())
        )
        requests = struct_array(
            bucket=partitions.targets,
            words=pc.binary_join(bucket_words, "\n"),
            counts=partitions.pack(counts),
        )
        yield pa.record_batch(
            {
                "ids": list_array([0, len(block)], block["id"]),
                "training": list_array([0, len(block)], block["training"]),
                "tokens": [pack(sizes, request_positions[codes])],
                "asks": list_array([0, len(requests)], requests),
            }
        )


def _build_vocabulary_bucket(asks: pa.Table, buckets: int) -> pa.Table:
    """Count one bucket's words and assign ids by frequency rank.

    Ranks are interleaved across buckets, so frequent words get small ids without a global sort.
    """
    bucket = asks["bucket"][0].as_py()
    encoded = (
        pc.split_pattern(asks["words"].combine_chunks(), "\n")
        .flatten()
        .dictionary_encode()
    )
    (block_counts,), _ = unpack_all(asks["counts"])
    counts = np.bincount(encoded.indices.to_numpy(), block_counts).astype(np.int64)
    word_counts = pa.table({"word": encoded.dictionary, "count": counts}).filter(
        counts > 0
    )
    ranked = word_counts.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.table(
        {
            "bucket": np.full(len(ranked), bucket),
            "word": ranked["word"],
            "word_id": np.arange(len(ranked)) * buckets + bucket + 1,
            "count": ranked["count"],
        }
    )


def _lookup_words(asks: pa.Table, known: pa.Table) -> pa.Table:
    words = pc.split_pattern(asks["words"].combine_chunks(), "\n")
    vocab_indices = (
        pc.index_in(words.flatten(), known["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    ids = np.append(known["word_id"].to_numpy(), UNKNOWN_ID)[vocab_indices]
    counts = np.append(known["count"].to_numpy(), 0)[vocab_indices]
    responses = pack_all(
        sizes_to_offsets(words.value_lengths().to_numpy()), ids, counts
    )
    return asks.select(["block", "bucket"]).append_column("answer", responses)


def _remap_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    sizes, codes = unpack(block["tokens"][0].as_py())
    (ids, counts), _ = unpack_all(answers.sort_by("bucket")["answer"])
    word_ids, first_indices, code_mapping = np.unique(
        ids, return_index=True, return_inverse=True
    )
    tokens = pa.array(
        [pack(sizes, code_mapping[codes], word_ids, counts[first_indices])]
    )
    metadata = block.select(["block", "ids", "training"]).append_column(
        "n_tokens", [[len(codes)]]
    )
    return metadata.append_column("tokens", tokens)

"""Quality rules for repetition within a document and boilerplate across a host's documents.

Menus, notices and footers are detected as lines that occur on many pages of the same host. Texts
are reduced to line hashes and counts in one pass, so boilerplate detection never shuffles raw text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import distinct_rows, list_sums, mix
from modelyard.llm.staging import stage
from modelyard.llm.texts import (
    Words,
    list_array,
    map_texts,
    temp_column_name,
    split_lines,
    split_words,
    struct_array,
    text_or_empty,
    utf8_bytes,
)
from modelyard.operators.execution import join_lookup
from modelyard.sources.storage import Folder, scratch_folder

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in MEASURES)
    + ", lines array<struct<line_no: int, line: long, words: long>>"
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for flagging boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it occurs in more than ``max_line_documents`` of the host's
    documents, and also in more than ``max_line_percent`` of them, if set.

    A line in at most ``max_chance_percent`` of a host's documents may just be a common phrase or
    part of near-duplicate content. It is then boilerplate only if it has more than
    ``max_chance_words`` words and occurs in more than ``max_line_documents`` mostly original
    documents: those with under half of their words in lines that exceed ``max_line_documents``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. It is ``depleted`` if boilerplate removal
    drops more than ``max_removed_percent`` of its words, or leaves fewer than ``min_words``.
    """

    min_words: int = 20
    max_repeat_percent: float = 30
    max_line_documents: int = 5
    max_line_percent: float = 0
    max_removed_percent: float = 70
    max_chance_percent: float = 1
    max_chance_words: int = 2


def assess_quality(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return each row's ``key``, quality metrics, boilerplate lines and pass/fail flags.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in 8-word windows that occur more than once in the text.
    - ``removed_lines``, ``n_removed_words``: zero-based boilerplate line numbers and word count.
    - ``base_failed``, ``depleted`` (see ``QualityLimits``) and ``kept``, true if neither is set.

    Line comparison ignores case, whitespace and digit values. Identical texts count as one document
    per host, so exact duplicates do not flag each other as boilerplate; each still gets an output
    row. A null text is treated as empty and fails, null hosts are grouped as one host, and a null
    key is treated like any other key. Other columns are neither read nor returned.
    """
    verdicts = _compute_verdicts(documents, limits, key, text, host)
    return verdicts.select(F.col("row.id").alias(key), *verdicts.columns[1:])


def filter_by_quality(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, keeping all columns and removing boilerplate."""
    join_key = temp_column_name()
    removed = temp_column_name()
    verdicts = _compute_verdicts(documents, limits, key, text, host).filter("kept")
    removals = (
        verdicts.select("row", "removed_lines").distinct().toDF(join_key, removed)
    )
    valid = documents.withColumn(join_key, _surrogate_key(key, text, host)).join(
        removals, join_key
    )
    cleaned = map_texts(_remove_lines, "string", text, F.col(removed))
    return valid.withColumn(text, F.when(F.col(text).isNotNull(), cleaned)).drop(
        join_key, removed
    )


def _surrogate_key(key: str, text: str, host: str) -> Column:
    """Build a join key that handles null or duplicate keys and avoids skew from duplicate texts."""
    content_hash = F.xxhash64(text_or_empty(text)).alias("content")
    return F.struct(
        F.col(key).alias("id"), F.xxhash64(host).alias("host"), content_hash
    )


def _compute_verdicts(
    documents: DataFrame, limits: QualityLimits, key: str, text: str, host: str
) -> DataFrame:
    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > limits.max_removed_percent * n_words
    depleted = (n_removed > 0) & (
        exceeds_removal_limit | (n_words - n_removed < limits.min_words)
    )
    profiled = documents.select(
        _surrogate_key(key, text, host),
        map_texts(_profile_texts, _PROFILE_SCHEMA, text),
    )
    with scratch_folder(documents.sparkSession) as scratch:
        profiles = stage(
            profiled.toDF("row", "profile").select("row", "profile.*"), scratch
        )
        result = profiles.join(
            _find_boilerplate(profiles, limits, scratch), "row", "left"
        ).select(
            "row",
            *MEASURES,
            F.coalesce("removed_lines", F.array()).alias("removed_lines"),
            n_removed.alias("n_removed_words"),
            base_failed.alias("base_failed"),
            depleted.alias("depleted"),
            (~base_failed & ~depleted).alias("kept"),
        )
        return stage(result)


def _find_boilerplate(
    profiles: DataFrame, limits: QualityLimits, scratch: Folder
) -> DataFrame:
    """Return the boilerplate line numbers and word count for each row that has boilerplate."""
    lines = profiles.select(
        "row", "row.host", "row.content", "n_words", F.inline("lines")
    )
    lines = lines.withColumn("line", F.xxhash64("host", "line"))
    host_counts = profiles.groupBy("row.host").agg(
        F.count_distinct("row.content").alias("pages")
    )
    large_hosts = stage(
        host_counts.filter(F.col("pages") > limits.max_line_documents), scratch
    )
    doc_freqs = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("having")
    )
    repeated_lines = doc_freqs.filter(F.col("having") > limits.max_line_documents)
    stats = join_lookup(repeated_lines, large_hosts, "host", "inner", salt_by="line")
    is_frequent = 100 * F.col("having") > limits.max_line_percent * F.col("pages")
    is_widespread = 100 * F.col("having") > limits.max_chance_percent * F.col("pages")
    flags = stats.select(
        "line", is_frequent.alias("frequent"), is_widespread.alias("widespread")
    )
    flags = stage(flags, scratch)
    shared = stage(join_lookup(lines, flags, "line", "inner", salt_by="row"), scratch)
    common_boilerplate = flags.filter(F.col("frequent") & F.col("widespread")).select(
        "line"
    )
    boilerplate = stage(
        common_boilerplate.union(_find_rare_boilerplate(shared, limits)), scratch
    )
    matches = join_lookup(shared, boilerplate, "line", "inner", salt_by="row").groupBy(
        "row"
    )
    return matches.agg(
        F.collect_set(F.struct("line_no", "words")).alias("found")
    ).select(
        "row",
        F.sort_array("found.line_no").alias("removed_lines"),
        _array_sum("found.words").alias("n_removed_words"),
    )


def _find_rare_boilerplate(shared: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return long lines that are not widespread but recur in otherwise different documents."""
    is_long = F.col("words") > limits.max_chance_words
    is_candidate = (F.col("frequent") & ~F.col("widespread") & is_long).alias("suspect")
    line_set = F.collect_set(F.struct("line_no", "line", "words", is_candidate)).alias(
        "found"
    )
    pages = shared.groupBy("host", "content", "n_words").agg(line_set)
    original_pages = pages.filter(2 * _array_sum("found.words") < F.col("n_words"))
    candidates = original_pages.select("content", F.inline("found")).filter("suspect")
    doc_freqs = candidates.groupBy("line").agg(
        F.count_distinct("content").alias("having")
    )
    return doc_freqs.filter(F.col("having") > limits.max_line_documents).select("line")


def _array_sum(column: str) -> Column:
    return F.reduce(column, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _profile_texts(texts: pa.Array) -> pa.StructArray:
    lines = split_lines(texts)
    by_line = split_words(lines.texts)
    words = Words(by_line.vocabulary, by_line.codes, by_line.offsets[lines.offsets])
    word_bytes, word_offsets = utf8_bytes(words.vocabulary)
    symbol_counts = list_sums(np.isin(word_bytes, list(SYMBOLS)), word_offsets)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    hashed = struct_array(
        line_no=lines.numbers, line=_hash_lines(lines.texts), words=by_line.sizes
    )
    return struct_array(
        n_words=words.sizes,
        word_chars=list_sums(word_lengths[words.codes], words.offsets),
        n_symbols=list_sums(symbol_counts[words.codes], words.offsets),
        n_dup_lines=list_sums(lines.repeats(), lines.offsets),
        n_repeat_words=list_sums(_in_repeated_window(words), words.offsets),
        lines=list_array(lines.offsets, hashed),
    )


def _hash_lines(lines: pa.Array) -> np.ndarray:
    lowercased = (
        pc.utf8_lower(lines).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    normalised = (
        b" ".join(line.translate(_DIGITS_TO_ZERO).split()) for line in lowercased
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, normalised), np.uint64).view(
        np.int64
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated windows. Candidates are found by hash, then compared word by word."""
    doc_indices, starts, hashes = words.windows(REPEAT_WINDOW_WORDS)
    group_ids = distinct_rows([mix(hashes, doc_indices) >> np.uint64(1)])[1]
    is_candidate = np.bincount(group_ids)[group_ids] > 1
    positions = starts[is_candidate] + np.arange(REPEAT_WINDOW_WORDS)[:, None]
    group_ids = distinct_rows([doc_indices[is_candidate], *words.codes[positions]])[1]
    mask = np.zeros(len(words.codes), bool)
    mask[positions[:, np.bincount(group_ids)[group_ids] > 1]] = True
    return mask


def _remove_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    def drop_lines(text: str, removed: set[int]) -> str:
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )

    rows = zip(texts.to_pylist(), line_numbers.to_pylist())
    return pa.array(
        [drop_lines(text, set(lines)) if lines else text for text, lines in rows],
        texts.type,
    )

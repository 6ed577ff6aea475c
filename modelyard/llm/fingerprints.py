"""Bottom-k sketches of word shingles, using only Spark's built-in functions.

A sketch is the sorted array of a text's k smallest distinct shingle hashes. It is a uniform sample
of the text's shingles, and all texts use the same hash function, so sketches can be compared and
merged without the original texts. A sketch of fewer than k hashes contains every shingle and gives
exact results. Sketches must be built with the same k to be compared or merged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.texts import WHITE_SPACE, temp_column_name, text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring the type and amount of whitespace.

    A text shorter than a shingle counts as one shingle. A null or blank text gives an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2 and shingle_words at least 1")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + offset) for offset in range(shingle_words))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(words)

    words = F.array_remove(F.split(text_or_empty(text), WHITE_SPACE), "")
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _bottom_k(F.array_distinct(_evaluate_once(word_hashes, hash_shingles)), k)


def fingerprint_documents(
    documents: DataFrame,
    *,
    text: str = "text",
    output: str = "sketch",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each row's ``sketch`` as the ``output`` column, replacing it if it already exists.

    Requires no shuffle and keeps all rows, including duplicates. A null text gives an empty sketch.
    """
    return documents.withColumn(output, sketch(text, k, shingle_words))


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingles.

    Merging sketches of chunks that overlap by ``shingle_words - 1`` words gives the full text's sketch.
    """
    return _bottom_k(F.array_union(left, right), k)


def merge_sketches_by_key(
    df: DataFrame, key: str, *, column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches per ``key``, for example across the parts of a book or the pages of a host.

    Null keys form their own group and null sketches are treated as empty. To handle skew, the bottom
    k hashes are first taken per salted key, so any group sends at most ``k * k`` to its final task.
    """
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    hashes_df = df.select(key, F.explode_outer(column).alias(hash_col)).distinct()
    for window in (
        Window.partitionBy(key, F.pmod(hash_col, F.lit(k))),
        Window.partitionBy(key),
    ):
        ordered = window.orderBy(F.asc_nulls_last(hash_col))
        hashes_df = hashes_df.withColumn(rank_col, F.row_number().over(ordered)).filter(
            F.col(rank_col) <= k
        )
    return hashes_df.groupBy(key).agg(
        F.sort_array(F.collect_list(hash_col)).alias(column)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    return _overlap_ratio(left, right, F.array_union(left, right), k, F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty. Returns null if ``query`` is so much smaller that none of its
    hashes falls within the range covered by the ``reference`` sketch.
    """
    return _overlap_ratio(query, reference, query, k, F.when(F.size(query) == 0, 1.0))


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count from a sketch."""
    range_fraction = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), range_fraction), F.size(hashes).cast("double")
    )


def to_hex(hashes: Column) -> Column:
    """Format a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def _overlap_ratio(
    left: Column, right: Column, base_hashes: Column, k: int, default: Column
) -> Column:
    """Compute the overlap ratio up to the smaller k-th hash, where both sketches are complete."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    sample_size = _evaluate_once(
        threshold, lambda limit: F.size(F.filter(base_hashes, lambda x: x <= limit))
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), sample_size), default
    )


def _bottom_k(distinct_hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(distinct_hashes), 1, k)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark does not recompute it per array element."""
    return F.transform(F.array(value), func)[0]

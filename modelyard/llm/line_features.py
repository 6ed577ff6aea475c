"""Extract language-independent numeric features from lines of text."""

import string

import numpy as np
import pyarrow.compute as pc

from modelyard.llm.arrays import distinct_rows, list_sums, is_run_start, parent_indices
from modelyard.llm.texts import Lines, split_words, utf8_bytes

# Bytes not listed here, such as | # * and control characters, are classified as symbols.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "punctuation": b",;:'\"()-",
}
FEATURES = (
    *(f"{name}_share" for name in (*BYTE_CLASSES, "symbol")),
    "log_bytes",
    "log_words",
    "log_word_length",
    "stuttered_word_share",
    "repeated_pair_share",
    "letterless_word_share",
    "opens_with_capital",
    "closes_sentence",
    "repeats_line",
)


def line_features(lines: Lines) -> np.ndarray:
    """Return a feature matrix with one row per line and columns in ``FEATURES`` order."""
    content, offsets = utf8_bytes(lines.texts)
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    classes = byte_to_class[content]
    sizes = np.diff(offsets)
    class_ratios = [
        list_sums(classes == i, offsets) / sizes for i in range(len(BYTE_CLASSES) + 1)
    ]

    words = split_words(lines.texts)
    line_indices = parent_indices(words.sizes)
    codes = words.codes
    distinct_pairs, _ = distinct_rows(
        [line_indices, codes, _previous_word_codes(codes, line_indices)]
    )
    has_no_letters = pc.invert(pc.match_substring_regex(words.vocabulary, r"\p{L}"))

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.offsets) / words.sizes

    def word_matches(pattern: str, word_indices: np.ndarray) -> np.ndarray:
        matches = pc.match_substring_regex(
            words.vocabulary.take(codes[word_indices]), pattern
        )
        return matches.to_numpy(zero_copy_only=False)

    return np.column_stack(
        [
            *class_ratios,
            np.log(sizes),
            np.log(words.sizes),
            np.log(mean_per_line(pc.utf8_length(words.vocabulary).to_numpy()[codes])),
            mean_per_line(~is_run_start(line_indices, codes)),
            1 - np.bincount(line_indices[distinct_pairs]) / words.sizes,
            mean_per_line(has_no_letters.to_numpy(zero_copy_only=False)[codes]),
            word_matches(r"^\p{Lu}", words.offsets[:-1]),
            word_matches(r"[.!?。]$", words.offsets[1:] - 1),
            lines.repeats(),
        ]
    )


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At sequence boundaries, the line's own features replace those of the missing neighbour.
    """
    sizes = np.diff(offsets)
    indices = np.arange(len(features))
    prev_indices = np.maximum(indices - 1, np.repeat(offsets[:-1], sizes))
    next_indices = np.minimum(indices + 1, np.repeat(offsets[1:], sizes) - 1)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features)),
        ]
    )


def _previous_word_codes(codes: np.ndarray, line_indices: np.ndarray) -> np.ndarray:
    """Return the previous word's code for each word. The first word of a line uses its own code."""
    return np.where(is_run_start(line_indices), codes, np.roll(codes, 1))

"""Elias-Fano encoding: stores a sorted sequence in about 2 + log2(mean gap) bits per value."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.llm.arrays import sizes_to_offsets, is_run_start


class EliasFano(NamedTuple):
    """A sequence encoded as four arrays of 64-bit words, which may be memory-mapped.

    ``header`` holds the number of low bits per value and the last value. ``lower`` packs the low
    bits. ``upper`` has a 0 for each possible high part, followed by a 1 per value in that bucket.
    ``ones_before`` counts the set bits before each word of ``upper``. Queries are vectorised.
    """

    header: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        count, last = len(values), int(values[-1])
        low_bits = max(0, (last // count).bit_length() - 1)
        word_idx, shift = np.divmod(np.arange(count) * low_bits, 64)
        lows = values & ((1 << low_bits) - 1)
        lower = np.zeros(count * low_bits // 64 + 2, np.int64)
        np.add.at(lower, word_idx, lows << shift)
        np.add.at(lower, word_idx + 1, (lows >> 1) >> (63 - shift))
        bits = np.zeros(((count + (last >> low_bits)) // 64 + 2) * 64, bool)
        bits[(values >> low_bits) + np.arange(1, count + 1)] = True
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        ones_before = sizes_to_offsets(np.bitwise_count(upper))
        return cls(np.array([low_bits, last]), lower, upper.view(np.int64), ones_before)

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Decode the values at the given indexes."""
        highs = self._select(1, indexes) - indexes - 1
        return (highs << self.header[0]) | self._lows(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's rank (the number of smaller values) and whether it is present."""
        low_bits, last = self.header.tolist()
        targets = np.minimum(targets, last + 1)
        highs = targets >> low_bits
        lows = targets & ((1 << low_bits) - 1)
        ranks = self._select(0, highs) - highs
        bucket_end = self._select(0, highs + 1) - highs - 1
        rows = np.flatnonzero(ranks < bucket_end)
        left, right, target_lows = ranks[rows], bucket_end[rows], lows[rows]
        while len(rows):
            middle = (left + right) >> 1
            is_less = self._lows(middle) < target_lows
            left, right = np.where(is_less, middle + 1, left), np.where(
                is_less, right, middle
            )
            ranks[rows] = left
            active = np.flatnonzero(left < right)
            rows, left, right, target_lows = (
                x[active] for x in (rows, left, right, target_lows)
            )
        return ranks, (ranks < bucket_end) & (self._lows(ranks) == lows)

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        low_bits = int(self.header[0])
        lower = self.lower.view(np.uint64)
        bit_offset = indexes * low_bits
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (lower[word_idx] >> shift) | ((lower[word_idx + 1] << 1) << (63 - shift))
        return bits.view(np.int64) & ((1 << low_bits) - 1)

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Locate the n-th ``bit`` in ``upper`` for each rank n, reading only the words needed."""
        cum_counts = (
            self.ones_before
            if bit
            else 64 * np.arange(len(self.upper) + 1) - self.ones_before
        )
        word_idx = np.searchsorted(cum_counts, ranks, side="right") - 1
        is_new_word = is_run_start(word_idx)
        read_idx = word_idx[is_new_word]
        words = self.upper[read_idx] if bit else ~self.upper[read_idx]
        positions = np.flatnonzero(
            np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        )
        skipped = (
            cum_counts[read_idx]
            - sizes_to_offsets(cum_counts[read_idx + 1] - cum_counts[read_idx])[:-1]
        )
        return (word_idx << 6) | (
            positions[ranks - skipped[np.cumsum(is_new_word) - 1]] & 63
        )

"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

The plan is a list of patterns, each with the number of sequences that use it. Plan size and
planning time depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_COMBINED = 3


class PackingPattern(NamedTuple):
    """Ordered (length, piece count) ``runs`` and the number of ``sequences`` with that layout."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class SumIndex:
    """Subset-sum index counting the singles, pairs and triples of available pieces per total length.

    Sums are small integers, so they index the table directly. A combination uses at most three
    pieces of one length, so the index only changes when fewer than three remain.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = np.zeros(len(counts), np.int64)
        self._ways = np.zeros((MAX_COMBINED + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts).tolist():
            self.add(length, int(counts[length]))

    def add(self, length: int, num_pieces: int) -> None:
        """Add pieces of the given length, or remove them if ``num_pieces`` is negative."""
        previous_count = min(self.counts[length], MAX_COMBINED)
        self.counts[length] += num_pieces
        delta = min(self.counts[length], MAX_COMBINED) - previous_count
        for _ in range(delta):
            for size in range(MAX_COMBINED, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-delta):
            for size in range(1, MAX_COMBINED + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces (up to three) that sum to ``gap``. Return their lengths, or None.

        Ties are broken by maximising the shortest piece, since short pieces fit more gaps later.
        """
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._take(gap, int(sizes[0])) if len(sizes) else None

    def _take(self, gap: int, size: int) -> list[int]:
        if size == 0:
            return []
        lengths = np.flatnonzero(self.counts[: gap // size + 1])
        for length in lengths[self._ways[size - 1, gap - lengths] > 0][::-1].tolist():
            self.add(length, -1)
            if self._ways[size - 1, gap - length]:
                break
            self.add(length, 1)
        return [*self._take(gap - length, size - 1), length]


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Build a packing plan for ``counts[n]`` pieces of each length n. The last index is the capacity.

    Start a sequence with the longest pieces and fill the gap with an exact complement. If none
    exists, add the longest pieces that fit and retry. Repeat the resulting pattern while enough
    pieces remain. Pieces from underfilled patterns are residuals, packed with best-fit decreasing.
    """
    capacity = len(counts) - 1
    available = SumIndex(counts)
    patterns, residuals = [], Counter()
    while available.longest(capacity):
        required_counts, gap = _fill_sequence(available, capacity)
        num_sequences = min(
            int(available.counts[length]) // n for length, n in required_counts.items()
        )
        used_counts = {
            length: num_pieces * num_sequences
            for length, num_pieces in required_counts.items()
        }
        for length, num_pieces in used_counts.items():
            available.add(length, -num_pieces)
        if gap:
            residuals.update(used_counts)
        else:
            patterns.append(
                PackingPattern(tuple(required_counts.items()), num_sequences)
            )
    return patterns + best_fit(residuals, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, filling identical sequences in a single step."""
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(counts.values())))
    ]
    for length, num_remaining in sorted(counts.items(), reverse=True):
        while num_remaining:
            free_space, pattern = bins.pop(bisect_left(bins, (length,)))
            num_pieces = min(free_space // length, num_remaining)
            num_filled = min(pattern.sequences, num_remaining // num_pieces)
            num_remaining -= num_filled * num_pieces
            runs = (*pattern.runs, (length, num_pieces))
            insort(
                bins,
                (free_space - length * num_pieces, PackingPattern(runs, num_filled)),
            )
            if num_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.sequences - num_filled),
                    ),
                )
    return [pattern for _, pattern in bins if pattern.runs]


def _fill_sequence(available: SumIndex, capacity: int) -> tuple[Counter, int]:
    """Return one sequence's piece counts by length and remaining gap, leaving ``available`` unchanged."""
    piece_counts, gap = Counter(), capacity
    while length := available.longest(gap):
        run_counts = _take_run(available, length, gap)
        piece_counts += run_counts
        gap -= sum(
            piece_length * num_pieces for piece_length, num_pieces in run_counts.items()
        )
    for length, num_pieces in piece_counts.items():
        available.add(length, num_pieces)
    return piece_counts, gap


def _take_run(available: SumIndex, length: int, gap: int) -> Counter:
    """Remove the longest run of ``length`` pieces that has an exact complement, plus that complement.

    If no complement is found, remove as many pieces of that length as fit.
    """
    max_pieces = min(gap // length, int(available.counts[length]))
    for num_pieces in range(max_pieces, max(max_pieces - MAX_COMBINED, 0), -1):
        available.add(length, -num_pieces)
        if (
            complement := available.take_complement(gap - length * num_pieces)
        ) is not None:
            return Counter({length: num_pieces}) + Counter(complement)
        available.add(length, num_pieces)
    available.add(length, -max_pieces)
    return Counter({length: max_pieces})

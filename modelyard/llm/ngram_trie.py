"""A compact trie for n-grams of a single order, based on Pibiri and Venturini (2019).

Level d has one node per distinct d-word prefix, in sorted order, and two Elias-Fano sequences:
pointers from each parent to its first child, and the children's word IDs. Each word ID is offset
by the last value under the previous parent, so the whole level is monotonically increasing.
A child lookup is a single successor search for the parent's base offset plus the word ID.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelyard.llm.arrays import sizes_to_offsets, is_run_start
from modelyard.llm.elias_fano import EliasFano

# Probabilities are quantised to one byte. The grid is quadratic in log space and finest near 1,
# where most back-off weights lie. All shards use the same grid, so sharding cannot affect scores.
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    10.0 ** (-14 * (np.arange(IMPOSSIBLE) / (IMPOSSIBLE - 1)) ** 2), 0.0
)

_BIN_EDGES = np.sqrt(PROBABILITIES[:-1] * PROBABILITIES[1:])


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the codes of the nearest ``PROBABILITIES`` entries in log space."""
    return np.searchsorted(-_BIN_EDGES, -probabilities, side="right").astype(np.uint8)


class TrieLevel(NamedTuple):
    """One trie level. ``words`` has a leading 0, so node i is stored at index i + 1."""

    pointers: EliasFano
    words: EliasFano

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word ID) pair, or -1 if not found."""
        is_start = is_run_start(parents)
        run_ids = np.cumsum(is_start) - 1
        distinct_parents = parents[is_start]
        bases = self.words.at(self.pointers.at(distinct_parents))
        indices, is_match = self.words.successor(bases[run_ids] + word_ids + 1)
        return np.where(
            is_match & (indices <= self.pointers.at(distinct_parents + 1)[run_ids]),
            indices - 1,
            -1,
        )


class NgramTrie(NamedTuple):
    """Trie levels with a probability code per n-gram and a back-off code per context."""

    levels: list[TrieLevel]
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def over(cls, buffer: bytes | mmap.mmap) -> NgramTrie:
        """Create a zero-copy view of the output of ``build_trie``, without decoding it."""
        content = np.frombuffer(buffer, "<i8")
        sizes = content[1 : 1 + content[0]]
        *sections, probabilities, backoffs = np.split(
            content[1 + len(sizes) :], np.cumsum(sizes[:-1])
        )
        num_fields = len(EliasFano._fields)
        sequences = [
            EliasFano(*sections[i : i + num_fields])
            for i in range(0, len(sections), num_fields)
        ]
        levels = [TrieLevel(*pair) for pair in zip(sequences[::2], sequences[1::2])]
        return cls(levels, probabilities.view(np.uint8), backoffs.view(np.uint8))

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return probability and back-off codes for columnar n-grams. Fastest on sorted input.

        Missing n-grams get probability ``IMPOSSIBLE``; missing contexts get back-off ``CERTAIN``.
        """
        probabilities = np.full(len(ngrams[0]), IMPOSSIBLE, np.uint8)
        backoffs = np.full(len(ngrams[0]), CERTAIN, np.uint8)
        rows = np.arange(len(ngrams[0]))
        nodes = np.zeros(len(ngrams[0]), np.int64)
        for level, word_ids in zip(self.levels, ngrams, strict=True):
            if level is self.levels[-1]:
                backoffs[rows] = self.backoffs[nodes]
            is_start = is_run_start(nodes, word_ids[rows])
            nodes = level.find(nodes[is_start], word_ids[rows[is_start]])[
                np.cumsum(is_start) - 1
            ]
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        probabilities[rows] = self.probabilities[nodes]
        return probabilities, backoffs


def build_trie(
    ngrams: Sequence[np.ndarray], probabilities: np.ndarray, backoffs: np.ndarray
) -> bytes:
    """Build a serialised trie from sorted, distinct n-grams, with one back-off weight per context."""
    sections = []
    is_new_node = np.arange(len(ngrams[0])) == 0
    for column in ngrams:
        is_new_parent = is_new_node
        is_new_node = is_new_node | is_run_start(column)
        word_ids = column[is_new_node]
        is_first_child = is_new_parent[is_new_node]
        pointers = np.concatenate(
            [[0], np.flatnonzero(is_first_child)[1:], [len(word_ids)]]
        )
        deltas = np.where(is_first_child, word_ids + 1, np.diff(word_ids, prepend=0))
        sections += [
            *EliasFano.encode(pointers),
            *EliasFano.encode(sizes_to_offsets(deltas)),
        ]
    for codes in (quantise(probabilities), quantise(backoffs)):
        sections.append(np.pad(codes, (0, -len(codes) % 8)).view(np.int64))
    return np.concatenate(
        [[len(sections), *map(len, sections)], *sections], dtype="<i8"
    ).tobytes()


def mmap_trie(trie_bytes: bytes, folder: str | None) -> NgramTrie:
    """Memory-map a trie, backed by an unnamed temporary file in ``folder`` if given.

    File-backed pages can be evicted under memory pressure. The mapping is released with the trie.
    """
    if folder is None:
        buffer = mmap.mmap(-1, len(trie_bytes))
        buffer.write(trie_bytes)
        return NgramTrie.over(buffer)
    with tempfile.TemporaryFile(dir=folder) as file:
        file.write(trie_bytes)
        file.flush()
        return NgramTrie.over(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

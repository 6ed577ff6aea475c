"""A word-level suffix automaton: the minimal automaton matching every substring of the passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.parcels import pack, unpack
from modelyard.llm.texts import Words


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton whose initial state is 0.

    Words are encoded as indices into ``alphabet``; ``len(alphabet)`` is the passage separator.
    ``edges`` holds the sorted transition keys, ``state * (len(alphabet) + 1) + word``, and
    ``targets`` their destination states. For each state, ``links`` holds its suffix link,
    ``depths`` the length of its longest substring, and ``first_ends`` the end position of its
    first occurrence, as an index into the concatenated words of the passages.
    """

    alphabet: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    first_ends: np.ndarray

    @classmethod
    def build(cls, passages: Words) -> SuffixAutomaton:
        """Index passages in linear time. Matches never cross a passage boundary."""
        separator = len(passages.vocabulary)
        boundaries = passages.offsets[1:]
        symbols = np.insert(passages.codes, boundaries, separator).tolist()
        positions = np.insert(np.arange(len(passages.codes)), boundaries, 0).tolist()
        transitions: list[dict[int, int]] = [{}]
        links = [-1]
        depths = [0]
        first_ends = [0]
        last = 0

        def add_state(
            outgoing: dict[int, int], link: int, depth: int, first_end: int
        ) -> int:
            transitions.append(outgoing)
            links.append(link)
            depths.append(depth)
            first_ends.append(first_end)
            return len(transitions) - 1

        for symbol, position in zip(symbols, positions):
            state = last
            last = add_state({}, 0, depths[last] + 1, position)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if depths[next_state] == (depth := depths[state] + 1):
                links[last] = next_state
                continue
            clone = add_state(
                dict(transitions[next_state]),
                links[next_state],
                depth,
                first_ends[next_state],
            )
            links[next_state] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = links[state]

        edges = np.repeat(
            np.arange(len(transitions)) * (separator + 1),
            [len(outgoing) for outgoing in transitions],
        )
        edges += np.array([symbol for outgoing in transitions for symbol in outgoing])
        targets = np.array(
            [target for outgoing in transitions for target in outgoing.values()]
        )
        order = np.argsort(edges)
        state_arrays = (np.maximum(links, 0), np.array(depths), np.array(first_ends))
        return cls(passages.vocabulary, edges[order], targets[order], *state_arrays)

    def to_parcel(self) -> bytes:
        """Serialize the automaton to compressed bytes for storage or broadcast."""
        alphabet_bytes = np.frombuffer(
            " ".join(self.alphabet.to_pylist()).encode(), np.uint8
        )
        edge_deltas = np.diff(self.edges, prepend=0)
        return pack(
            alphabet_bytes,
            edge_deltas,
            self.targets,
            self.links,
            self.depths,
            self.first_ends,
        )

    @classmethod
    def from_parcel(cls, payload: bytes) -> SuffixAutomaton:
        """Deserialize an automaton from the output of ``to_parcel``."""
        alphabet_bytes, edge_deltas, *arrays = unpack(payload)
        alphabet = pa.array(
            alphabet_bytes.astype(np.uint8).tobytes().split(), pa.string()
        )
        return cls(alphabet, np.cumsum(edge_deltas), *arrays)

    def matching_statistics(
        self, texts: Words, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics, advancing all texts together one word at a time.

        For each word, return the length (capped at ``limit``) of the longest substring ending at
        that word that occurs in the passages, and the end position of its first occurrence there.
        """
        alphabet = self.alphabet.cast(texts.vocabulary.type)
        symbols = (
            pc.index_in(texts.vocabulary, alphabet)
            .fill_null(-1)
            .to_numpy()[texts.codes]
        )
        lengths, first_ends = np.zeros((2, len(symbols)), np.int64)
        positions = texts.offsets[:-1]
        ends = texts.offsets[1:]
        states, match_lengths = np.zeros((2, len(positions)), np.int64)
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            states, match_lengths = self._advance(
                states[is_active], match_lengths[is_active], symbols[positions]
            )
            match_lengths = np.minimum(match_lengths, limit)
            suffix_states = self.links[states]
            states = np.where(
                self.depths[suffix_states] >= limit, suffix_states, states
            )
            lengths[positions], first_ends[positions] = (
                match_lengths,
                self.first_ends[states],
            )
            positions = positions + 1
        return lengths, first_ends

    def _advance(
        self, states: np.ndarray, match_lengths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume each symbol, following suffix links until a transition exists or none remain."""
        next_states, next_lengths = np.zeros((2, len(states)), np.int64)
        rows = np.flatnonzero(symbols >= 0)
        states = states[rows]
        match_lengths = match_lengths[rows]
        while len(rows):
            edge_keys = states * (len(self.alphabet) + 1) + symbols[rows]
            edge_indices = np.minimum(
                np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
            )
            has_edge = self.edges[edge_indices] == edge_keys
            next_states[rows[has_edge]] = self.targets[edge_indices[has_edge]]
            next_lengths[rows[has_edge]] = match_lengths[has_edge] + 1
            needs_fallback = ~has_edge & (states > 0)
            rows = rows[needs_fallback]
            states = self.links[states[needs_fallback]]
            match_lengths = self.depths[states]
        return next_states, next_lengths

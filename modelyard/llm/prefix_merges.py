"""Byte-pair encoding (BPE) of words by dynamic programming over their prefixes.

Two tokens are compatible if encoding their concatenation yields the same two tokens. A sequence is
a valid encoding if and only if all adjacent tokens are compatible, and dropping its last token
leaves the encoding of a prefix. Each prefix therefore has a unique last token: the only suffix
match that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
(1975) lists these candidates as the word is scanned. Running time is linear in the word length.

Encoding is vectorized across words, advancing one symbol per step. The few words that are too long
to batch efficiently are encoded individually.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from modelyard.llm.arrays import sizes_to_offsets

MAX_VECTORIZED_SYMBOLS = 48

_PAIR_CACHE_SIZE = 2**16
_MISSING = -1


class MergeTable:
    """BPE ``merges`` in rank order over the base token ids ``symbols``. All ids are below ``size``.

    Each merge is a (left, right, result) tuple of token ids. Merges that can never apply, because
    their parts are incompatible under the earlier merges, are dropped.
    """

    def __init__(
        self, symbols: Iterable[int], merges: Sequence[tuple[int, int, int]], size: int
    ) -> None:
        self.spellings = {symbol: (symbol,) for symbol in symbols}
        self._size, self._ranks = size, {}
        self._made_at = [_MISSING] * size
        self._parts = [(_MISSING, _MISSING)] * size
        forward_refs = set()
        for left, right, token in merges:
            if left not in self.spellings or right not in self.spellings:
                forward_refs |= {left, right}
            elif self.is_compatible(pair := left * size + right):
                if token in forward_refs:
                    raise ValueError(
                        "a merge uses a token that only a later merge makes"
                    )
                self._made_at[token] = self._ranks[pair] = len(self._ranks)
                self._parts[token] = left, right
                self.spellings[token] = self.spellings[left] + self.spellings[right]
        self._ranked_pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._origins = np.vstack([self._made_at, np.array(self._parts).T])

    def is_compatible(self, pair: int) -> bool:
        """Check whether the token pair packed as ``left * size + right`` is compatible.

        Undoes both tokens' merges to see if a merge across their boundary would take priority.
        """
        left, right = divmod(pair, self._size)
        rank_limit = no_merge_rank = len(self._ranks)
        while self._ranks.get(left * self._size + right, no_merge_rank) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._made_at[right] != _MISSING:
                # Equal-rank merges apply left to right, so the boundary merge also wins a tie here.
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``is_compatible``."""
        token_ranks, left_parts, right_parts = self._origins
        compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        rank_limit = len(self._ranks)
        while len(rows):
            ranks = self._ranked_pairs.get_indexer(left * self._size + right)
            has_conflict = (ranks != _MISSING) & (ranks < rank_limit)
            compatible[rows[has_conflict]] = False
            left_ranks = token_ranks[left]
            right_ranks = token_ranks[right]
            undo_left = np.flatnonzero(~has_conflict & (left_ranks > right_ranks))
            undo_right = np.flatnonzero(
                ~has_conflict & (right_ranks >= np.maximum(left_ranks, 0))
            )
            rows = np.append(rows[undo_left], rows[undo_right])
            rank_limit = np.append(left_ranks[undo_left], right_ranks[undo_right] + 1)
            left = np.append(right_parts[left[undo_left]], left[undo_right])
            right = np.append(right[undo_left], left_parts[right[undo_right]])
        return compatible


class PrefixEncoder:
    """BPE encoder for symbol sequences. Takes the same arguments as ``MergeTable``."""

    def __init__(
        self, symbols: Iterable[int], merges: Sequence[tuple[int, int, int]], size: int
    ) -> None:
        self._table = MergeTable(symbols, merges, size)
        self._size = size
        self._moves, self._fallbacks, self._matches = self._match_suffixes(
            self._table.spellings
        )
        self._steps = pd.Index(list(self._moves), dtype=np.int64)
        self._fallback_array = np.array(self._fallbacks)
        self._longest = np.array(
            [hits[0][0] if hits else _MISSING for hits in self._matches]
        )
        self._lengths, self._next_shorter = np.zeros((2, size), np.int64)
        for (token, length), *shorter_matches in filter(None, self._matches):
            self._lengths[token] = length
            self._next_shorter[token] = (
                shorter_matches[0][0] if shorter_matches else _MISSING
            )

    def encode_many(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode concatenated words delimited by ``offsets``. Return token offsets and tokens."""
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > MAX_VECTORIZED_SYMBOLS
        output = np.full(len(symbols), _MISSING, np.int32)
        for start, end in zip(starts[is_long], ends[is_long]):
            tokens = self.encode(symbols[start:end].tolist())
            output[start : start + len(tokens)] = tokens
        starts, ends = starts[~is_long], ends[~is_long]
        last_tokens = self._last_tokens(symbols, starts, ends)
        while len(active := np.flatnonzero(starts < ends)):
            starts, ends = starts[active], ends[active]
            output[ends - 1] = tokens = last_tokens[ends - 1]
            ends = ends - self._lengths[tokens]
        is_token = output != _MISSING
        return sizes_to_offsets(is_token)[offsets], output[is_token]

    def encode(self, symbols: Iterable[int]) -> list[int]:
        """Encode one word. Equivalent to applying all merges in rank order, each left to right."""
        size = self._size
        transitions = self._moves
        failure_links = self._fallbacks
        matches = self._matches
        compatible = lru_cache(_PAIR_CACHE_SIZE)(self._table.is_compatible)
        last_tokens = [_MISSING]
        back_pointers = [0]
        state = 0
        for end, symbol in enumerate(symbols, 1):
            while (transition_key := state * size + symbol) not in transitions:
                state = failure_links[state]
            state = transitions[transition_key]
            for token, length in matches[state]:
                if length == end or compatible(
                    last_tokens[end - length] * size + token
                ):
                    break
            last_tokens.append(token)
            back_pointers.append(end - length)
        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(last_tokens[end])
            end = back_pointers[end]
        return tokens[::-1]

    def _last_tokens(
        self, symbols: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last token of every prefix of the words spanning ``pos`` to ``ends``."""
        last_tokens = np.empty(len(symbols), np.int64)
        states = np.zeros(len(pos), np.int64)
        step = 0
        while len(active := np.flatnonzero(pos < ends)):
            pos = pos[active]
            ends = ends[active]
            step = step + 1
            states = self._advance(states[active], symbols[pos])
            indices, tokens = pos, self._longest[states]
            while len(indices):
                last_tokens[indices] = tokens
                non_initial = np.flatnonzero(self._lengths[tokens] < step)
                indices = indices[non_initial]
                tokens = tokens[non_initial]
                prev_tokens = last_tokens[indices - self._lengths[tokens]]
                incompatible = np.flatnonzero(
                    ~self._table.are_compatible(prev_tokens, tokens)
                )
                indices = indices[incompatible]
                tokens = self._next_shorter[tokens[incompatible]]
            pos = pos + 1
        return last_tokens

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol. Transition n leads to state n + 1."""
        result = np.empty_like(states)
        rows = np.arange(len(states))
        while len(rows):
            result[rows] = dest = (
                self._steps.get_indexer(states * self._size + symbols[rows]) + 1
            )
            unmatched = np.flatnonzero(dest == 0)
            rows = rows[unmatched]
            states = self._fallback_array[states[unmatched]]
        return result

    def _match_suffixes(
        self, spellings: dict
    ) -> tuple[dict[int, int], list[int], list[tuple]]:
        """Build Aho-Corasick transitions, failure links and per-state matches (longest first)."""
        size = self._size
        transitions = {}
        children = [[]]
        matches = [()]
        for token, spelling in spellings.items():
            state = 0
            for symbol in spelling:
                if (transition_key := state * size + symbol) not in transitions:
                    transitions[transition_key] = len(matches)
                    children[state].append(symbol)
                    children.append([])
                    matches.append(())
                state = transitions[transition_key]
            matches[state] = ((token, len(spelling)),)
        failure_links = [0] * len(matches)
        queue = deque(transitions[sym] for sym in children[0])
        while queue:
            parent = queue.popleft()
            for symbol in children[parent]:
                state = transitions[parent * size + symbol]
                suffix_state = failure_links[parent]
                while (
                    transition_key := suffix_state * size + symbol
                ) not in transitions:
                    suffix_state = failure_links[suffix_state]
                failure_links[state] = transitions[transition_key]
                matches[state] += matches[transitions[transition_key]]
                queue.append(state)
        return transitions, failure_links, matches

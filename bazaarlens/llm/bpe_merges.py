"""Vectorized byte-pair encoding using speculation and verification.

A token sequence is the encoding of its word if and only if every adjacent token pair is the
encoding of its own bytes (Berglund and van der Merwe, 2023). A cheap greedy candidate can therefore
be verified pairwise, and only words with an incompatible pair need the iterative merge algorithm.

Words are concatenated into a flat ``symbols`` array of single-byte token ids, and ``word_ids``
maps each symbol to its word. An encoding is an array of the same length that stores each token at
the position of its first byte, and ``NO_TOKEN`` elsewhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

NO_TOKEN = -1
NO_MERGE_RANK = (1 << 30) - 1
LONG_WORD_THRESHOLD = 64


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` ids, as (left, right, result) in rank order."""

    def __init__(
        self, size: int, alphabet: Iterable[int], merges: Sequence[tuple[int, int, int]]
    ):
        left_ids, right_ids, self.results = np.array(merges, np.int64).reshape(-1, 3).T
        self.size = size
        self.pairs = pd.Index(left_ids * size + right_ids)
        self.born, self.left, self.right = np.full((3, size), -1)
        ranks = np.arange(len(merges))
        self.born[self.results] = ranks
        self.left[self.results], self.right[self.results] = left_ids, right_ids
        max_child_rank = np.maximum(self.born[left_ids], self.born[right_ids])
        if (self.born[self.results] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError("every merge must make a new token from earlier ones")
        reachable = self.compatible(left_ids, right_ids, before=ranks)
        self._build_trie(
            alphabet, [merge for merge, ok in zip(merges, reachable) if ok]
        )

    def _build_trie(
        self, alphabet: Iterable[int], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        """Build a trie of the tokens that encode to themselves; edge n leads to node n + 1."""
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        for left, right, result in merges:
            if left in token_symbols and right in token_symbols:
                token_symbols[result] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self.size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(list(edges))
        self.token_at_node = np.full(len(edges) + 1, NO_TOKEN)
        self.token_at_node[terminal_nodes] = list(token_symbols)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE_RANK`` if it has no merge rule."""
        return self.pairs.get_indexer(left * self.size + right) & NO_MERGE_RANK

    def propose(self, symbols: np.ndarray, chunk_starts: np.ndarray) -> np.ndarray:
        """Encode by greedy longest match, traversing the trie for all chunks in lockstep."""
        encoding = np.full(len(symbols), NO_TOKEN)
        start = chunk_starts
        end = np.append(chunk_starts[1:], len(symbols))
        cursor = start.copy()
        match_end = start.copy()
        node = np.zeros_like(start)
        while len(start):
            node = self.edges.get_indexer(node * self.size + symbols[cursor]) + 1
            cursor += 1
            token = self.token_at_node[node]
            matched = np.flatnonzero(token != NO_TOKEN)
            encoding[start[matched]], match_end[matched] = (
                token[matched],
                cursor[matched],
            )
            restart = (node == 0) | (cursor == end)
            start = np.where(restart, match_end, start)
            cursor = np.where(restart, match_end, cursor)
            node[restart] = 0
            active = np.flatnonzero(start < end)
            start = start[active]
            end = end[active]
            node = node[active]
            cursor = cursor[active]
            match_end = match_end[active]
        return encoding

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before=NO_MERGE_RANK
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary no merge with rank below ``before`` crosses.

        Undoes the merges at the token boundary in reverse rank order. A pair is incompatible if
        the newly adjacent tokens would have merged before the step just undone. Rank ties go to
        the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            crosses = self.ranks(left, right) < before
            is_compatible[pair_ids[crosses]] = False
            active = np.flatnonzero(
                ~crosses & (np.maximum(self.born[left], self.born[right]) >= 0)
            )
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            undo_left = self.born[left] > self.born[right]
            before = np.where(undo_left, self.born[left], self.born[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    def merge_short_words(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Encode words exactly, applying each word's lowest-rank merge on every pass."""
        encoding = np.full(len(symbols), NO_TOKEN)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        while len(tokens):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks = np.append(self.ranks(tokens[:-1], tokens[1:]), NO_MERGE_RANK)
            ranks[starts - 1] = NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            has_merge = best_merges >> 32 < NO_MERGE_RANK
            merge_positions = best_merges[has_merge] & 0xFFFFFFFF
            tokens[merge_positions] = self.results[ranks[merge_positions]]
            is_active = has_merge.repeat(np.diff(starts, append=len(tokens)))
            encoding[positions[~is_active]] = tokens[~is_active]
            is_active[merge_positions + 1] = False
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            positions = positions[active]
            word_ids = word_ids[active]
        return encoding

    def merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Encode one word exactly using a heap, since repeated passes would take quadratic time."""
        encoding = symbols.tolist()
        end = len(encoding)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        initial_ranks = self.ranks(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(initial_ranks)
            if rank < NO_MERGE_RANK
        )

        def rank_at(pos: int) -> int:
            if pos < 0 or encoding[pos] == NO_TOKEN or next_pos[pos] == end:
                return NO_MERGE_RANK
            pair_key = encoding[pos] * self.size + encoding[next_pos[pos]]
            return (
                self.pairs.get_loc(pair_key)
                if pair_key in self.pairs
                else NO_MERGE_RANK
            )

        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            encoding[pos], encoding[right_pos] = int(self.results[rank]), NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) < NO_MERGE_RANK:
                    heapq.heappush(heap, (rank, neighbour))
        return encoding

    def failing_words(self, encoding: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the ids of words that have incompatible adjacent tokens in ``encoding``."""
        positions = np.flatnonzero(encoding != NO_TOKEN)
        tokens = encoding[positions]
        word_ids = word_ids[positions]
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        return word_ids[
            pair_starts[~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])]
        ]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` as a flat token array and its word offsets."""
        lengths = np.diff(offsets)
        word_ids = np.arange(len(lengths)).repeat(lengths)
        # Any candidate can be verified, so chunk long words to keep the trie traversal short.
        chunk_starts = np.flatnonzero(
            (np.arange(len(word_ids)) - offsets[word_ids]) % LONG_WORD_THRESHOLD == 0
        )
        encoding = self.propose(symbols, chunk_starts)

        is_invalid = np.zeros(len(lengths), bool)
        is_invalid[self.failing_words(encoding, word_ids)] = True
        short_idx = np.flatnonzero(
            (is_invalid & (lengths <= LONG_WORD_THRESHOLD))[word_ids]
        )
        encoding[short_idx] = self.merge_short_words(
            symbols[short_idx], word_ids[short_idx]
        )
        for word_id in np.flatnonzero(is_invalid & (lengths > LONG_WORD_THRESHOLD)):
            span = slice(offsets[word_id], offsets[word_id + 1])
            encoding[span] = self.merge_long_word(symbols[span])

        positions = np.flatnonzero(encoding != NO_TOKEN)
        return encoding[positions], np.searchsorted(positions, offsets)

"""Batched byte-pair encoding (BPE) merges, using an inverted index from each pair to its occurrences.

Merging word by word repeatedly searches for the best pair. Instead, the symbols of all words are stored in one linked
list, and each mergeable pair maps to a list of its positions. Pending ranks are popped from a min-heap; each merge is
applied at all its positions in one vectorised step, and only the lists of adjacent pairs are updated.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets, mark_run_starts

NO_RANK = -1
NO_SYMBOL = -1

# Looking up a pair takes several times the memory of storing it, so the index is built in batches of this size.
PAIRS_PER_BATCH = 1 << 18


class MergeTable(NamedTuple):
    """Sorted, bit-packed ``pairs`` of token ids, their ``ranks``, and the ``merged`` token ids indexed by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], NO_RANK)


def build_merge_table(merges: np.ndarray) -> MergeTable:
    """Build a lookup table from rows of (left, right, merged) token ids, given in rank order."""
    left, right, merged = merges.astype(np.int64).T
    rank_by_token = np.full(merges.max() + 1, NO_RANK)
    np.maximum.at(rank_by_token, merged, np.arange(len(merges)))
    if (
        np.maximum(rank_by_token[left], rank_by_token[right]) >= np.arange(len(merges))
    ).any():
        raise ValueError("every merge must rank after the merges that make its parts")
    ranks = np.argsort(left << 32 | right)
    return MergeTable((left << 32 | right)[ranks], ranks, merged)


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to words given as concatenated ``symbols`` and word ``lengths``; return the same format."""
    index = _PairIndex(symbols, lengths_to_offsets(lengths), table)
    while index.active:
        index.apply(heapq.heappop(index.active))
    has_symbol = index.symbols[:-1] != NO_SYMBOL
    return index.symbols[:-1][has_symbol], np.diff(
        lengths_to_offsets(has_symbol)[lengths_to_offsets(lengths)]
    )


class _PairIndex:
    """Tracks pairs by the position of their left symbol. A sentinel position past the end marks word boundaries."""

    def __init__(self, symbols: np.ndarray, word_starts: np.ndarray, table: MergeTable):
        sentinel = len(symbols)
        self.table = table
        self.symbols = np.append(symbols, NO_SYMBOL).astype(np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[word_starts - 1] = self.before[word_starts] = sentinel
        self.rank_at = np.full(sentinel + 1, NO_RANK, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, sentinel, PAIRS_PER_BATCH):
            self._enter(
                np.arange(start, min(start + PAIRS_PER_BATCH, sentinel), dtype=np.int32)
            )

    def apply(self, rank: int) -> None:
        """Merge all remaining occurrences of the pair, dropping stale entries invalidated by earlier merges."""
        left_pos = np.sort(np.concatenate(self.occurrences.pop(rank)))
        left_pos = left_pos[
            mark_run_starts(left_pos) & (self.rank_at[left_pos] == rank)
        ]
        if not len(left_pos):
            return
        overlaps = self.after[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # In a run of identical symbols, merge every other pair, starting from the left.
            indices = np.arange(len(left_pos))
            left_pos = left_pos[
                (indices - np.maximum.accumulate(indices * np.r_[True, ~overlaps])) % 2
                == 0
            ]

        right_pos = self.after[left_pos]
        self.symbols[left_pos], self.symbols[right_pos], self.rank_at[right_pos] = (
            self.table.merged[rank],
            NO_SYMBOL,
            NO_RANK,
        )
        self.after[left_pos] = self.after[right_pos]
        self.before[self.after[left_pos]] = left_pos
        self._enter(np.concatenate([self.before[left_pos], left_pos]))

    def _enter(self, positions: np.ndarray) -> None:
        """Look up the pairs that now start at these positions and add them to their occurrence lists."""
        ranks = self.table.rank_of(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self.occurrences:
                self.occurrences[rank].append(positions[start:end])
            elif rank != NO_RANK:
                self.occurrences[rank] = [positions[start:end]]
                heapq.heappush(self.active, rank)

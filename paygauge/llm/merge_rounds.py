"""Vectorized byte-pair encoding (BPE) for batches of words stored as flat symbol arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from paygauge.llm.batches import RaggedArray, flag_run_starts

# Each merge in a word takes one round, so longer words use a heap to avoid quadratic time.
MAX_ROUND_SYMBOLS = 512

_SYMBOLS_PER_CHUNK = 1 << 16
_NO_MERGE = np.iinfo(np.int32).max
_REMOVED_SYMBOL = -1


class MergeTable:
    """Lookup table of ranked BPE merge rules for adjacent symbols. Symbols must be non-negative."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        """``merges`` maps each symbol pair to ``(rank, merged_symbol)``."""
        self._merges = dict(merges)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # A failed lookup returns index -1, which selects the sentinel appended here.
        self._ranks, self._results = np.array(
            [*merges.values(), (_NO_MERGE, _REMOVED_SYMBOL)], np.int32
        ).T.copy()

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply merges to each non-empty word until none remain, lowest rank first and leftmost on ties."""
        if not len(words):
            return words
        chunks = [self._merge_part(chunk) for chunk in words.parts(_SYMBOLS_PER_CHUNK)]
        return RaggedArray.from_lengths(
            *map(
                np.concatenate,
                zip(*((chunk.values, chunk.lengths) for chunk in chunks)),
            )
        )

    def _merge_part(self, words: RaggedArray) -> RaggedArray:
        merged = np.full(len(words.values), _REMOVED_SYMBOL, np.int32)
        is_short = words.lengths <= MAX_ROUND_SYMBOLS
        positions = np.flatnonzero(np.repeat(is_short, words.lengths))
        self._merge_in_rounds(
            words.values[positions], positions, words.lengths[is_short], merged
        )
        for start, stop in zip(
            words.offsets[:-1][~is_short], words.offsets[1:][~is_short]
        ):
            merged[start:stop] = self._merge_overlong(words.values[start:stop].tolist())
        remaining = np.flatnonzero(merged != _REMOVED_SYMBOL)
        return RaggedArray(merged[remaining], np.searchsorted(remaining, words.offsets))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply one merge per word in each round, writing finished words to their ``positions`` in ``out``."""
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            ends = np.cumsum(lengths)
            pairs[ends - 1] = -1
            ranks = self._ranks[pairs]
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            word_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            target_ranks = min_ranks[word_indices]
            keep_mask = target_ranks != _NO_MERGE
            finished = np.flatnonzero(~keep_mask)
            out[positions[finished]] = symbols[finished]

            candidates = np.flatnonzero(keep_mask & (ranks == target_ranks))
            leftmost = candidates[flag_run_starts(word_indices[candidates])]
            symbols[leftmost] = self._results[pairs[leftmost]]
            keep_mask[leftmost + 1] = False

            unfinished = min_ranks != _NO_MERGE
            lengths = lengths[unfinished] - 1
            changed = np.cumsum(lengths) - (ends[unfinished] - 1 - leftmost)
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            positions = positions[remaining]
            pairs = pairs[remaining]
            stale = np.concatenate([changed - 1, changed])
            pairs[stale] = self._find(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )

    def _merge_overlong(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to a single long word, using a heap."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int]] = []

        def get_merge(pos: int) -> tuple[int, int] | None:
            return (
                self._merges.get((symbols[pos], symbols[next_pos[pos]]))
                if next_pos[pos] < size
                else None
            )

        def push_merge(pos: int) -> None:
            if pos >= 0 and (merge := get_merge(pos)):
                heapq.heappush(heap, (merge[0], pos, merge[1]))

        for pos in range(size):
            push_merge(pos)
        while heap:
            rank, pos, merged_symbol = heapq.heappop(heap)
            if get_merge(pos) == (rank, merged_symbol):
                symbols[pos], symbols[next_pos[pos]] = merged_symbol, _REMOVED_SYMBOL
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return symbols

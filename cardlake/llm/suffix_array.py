"""A suffix array over a sequence of word ids, built and searched with vectorized NumPy operations.

Word ids are positive. Zero is a separator that no match can cross; every sequence must start and end with one.
"""

from collections.abc import Iterator

import numpy as np

# Maximum number of occurrences processed per chunk.
_OCCURRENCE_CHUNK_SIZE = 2**20


class SuffixArray:
    """Suffix array of ``words``. ``order`` holds the suffix positions, sorted by at least their first ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = words
        self.order = _sort_suffixes(words, depth)

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each ``query[start:start + length]``, return the range of ``order`` whose suffixes have that prefix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for offset in range(lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (lengths[active] > offset)]
            targets = query[starts[active] + offset]
            low[active] = self._first_at_least(
                low[active], high[active], offset, targets
            )
            high[active] = self._first_at_least(
                low[active], high[active], offset, targets + 1
            )
        return low, high

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position in ``words``, position in ``query`` and length of each maximal exact match.

        Each ``query[start:start + length]`` is a seed that must match in full. A longer match is a run of
        seed occurrences at the same offset between the two sequences, so only the first and last occurrence
        of each run are kept and then paired.
        """
        run_starts = [np.empty((2, 0), np.int64)]
        run_ends = [np.empty((2, 0), np.int64)]
        for seed_idx, text_pos in self._occurrences(
            *self.ranges(query, starts, lengths)
        ):
            query_pos = starts[seed_idx]
            length = lengths[seed_idx]
            prev_word = query[query_pos - 1]
            next_word = query[query_pos + length]
            is_run_start = (prev_word == 0) | (prev_word != self.words[text_pos - 1])
            is_run_end = (next_word == 0) | (next_word != self.words[text_pos + length])
            run_starts.append(
                np.stack([query_pos, text_pos - query_pos])[:, is_run_start]
            )
            run_ends.append(
                np.stack([query_pos + length, text_pos - query_pos])[:, is_run_end]
            )
        (start, offset), (end, _) = [
            bounds[:, np.lexsort(bounds)]
            for bounds in map(np.hstack, (run_starts, run_ends))
        ]
        return start + offset, start, end - start

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``offset`` is at least the target.

        The suffixes in each range must share their first ``offset`` words.
        """
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_below = (
                self.words.take(
                    self.order.take(middle, mode="clip") + offset, mode="clip"
                )
                < targets
            )
            low = np.where(is_active & is_below, middle + 1, low)
            high = np.where(is_active & ~is_below, middle, high)
        return low

    def _occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the range index and position of every suffix in the ranges, in chunks of bounded size."""
        sizes = high - low
        ends, total = np.cumsum(sizes), sizes.sum()
        for chunk_start in range(0, total, _OCCURRENCE_CHUNK_SIZE):
            flat_idx = np.arange(
                chunk_start, min(chunk_start + _OCCURRENCE_CHUNK_SIZE, total)
            )
            range_idx = np.searchsorted(ends, flat_idx, "right")
            yield range_idx, self.order[high[range_idx] - (ends[range_idx] - flat_idx)]


def _sort_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(words)
    bits_per_word = max(int(words.max()).bit_length(), 1)
    sorted_depth = 63 // bits_per_word
    padded = np.pad(words, (0, sorted_depth))
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys = keys << bits_per_word | padded[offset : offset + size]

    order = np.arange(size)
    slots = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while True:
        sort_idx = np.argsort(keys)
        suffixes = order[slots[sort_idx]]
        keys = keys[sort_idx]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if sorted_depth >= depth or not is_tied.any():
            return order
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], slots, 0)) + 1
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + sorted_depth, size)]
        )
        sorted_depth *= 2

"""Wu-Manber (1994) multi-pattern search over integer sequences.

The search hashes only the suffix block (the last few symbols) of the current window. The shift
table gives how far the window can advance without missing a match. When the shift is zero, the
suffix hash selects a bucket of candidate patterns, the prefix hash narrows that bucket, and the
remaining candidates are verified symbol by symbol.
"""

from collections.abc import Callable

import numpy as np

from loanloom.llm.batches import GOLDEN_RATIO_64, split_by_size, expand_ranges

_LANE_LENGTH = 128
_COMPARISONS_PER_STEP = 2**20


def find_candidate_starts(
    num_positions: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the positions where the shift table indicates a possible match.

    The scan is vectorized by splitting the input into fixed-length lanes with one cursor each.
    """
    cursors = np.arange(0, num_positions, _LANE_LENGTH)
    lane_ends = np.minimum(cursors + _LANE_LENGTH, num_positions)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = get_shifts(cursors)
        candidates.append(cursors[shifts <= 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


class WuManber:
    """Matcher for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._slot_bits = (32 * len(patterns)).bit_length()

        symbols = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2**self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, starts - shift)] = shift

        buckets = self._buckets(symbols, starts)
        self._by_bucket = np.argsort(buckets).astype(np.int32)
        self._sorted_buckets = buckets[self._by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and pattern index of every match, including overlaps, in any order."""
        num_positions = len(symbols) - self.length + 1
        starts = find_candidate_starts(
            num_positions, lambda pos: self._shifts[self._slots(symbols, pos)]
        )
        buckets = self._buckets(symbols, starts)
        low, high = (
            np.searchsorted(self._sorted_buckets, buckets, s) for s in ("left", "right")
        )
        matches = [np.empty((2, 0), np.int64)]
        for chunk in split_by_size(high - low, _COMPARISONS_PER_STEP):
            candidate_ids, bucket_entries = expand_ranges(low[chunk], high[chunk])
            match_starts = starts[chunk][candidate_ids]
            pattern_ids = self._by_bucket[bucket_entries]
            for offset in range(self.length):
                is_match = (
                    symbols[match_starts + offset]
                    == self._patterns[pattern_ids, offset]
                )
                match_starts = match_starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.vstack([match_starts, pattern_ids]))
        match_starts, pattern_ids = np.hstack(matches)
        return match_starts, pattern_ids

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the shift table slot for the suffix block of each window at ``starts``."""
        hashes = self._hashes(symbols, starts + self.length - self._block)
        return hashes >> np.uint64(64 - self._slot_bits)

    def _buckets(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(32)
        return (
            self._slots(symbols, starts) << half_bits
            | self._hashes(symbols, starts) >> half_bits
        )

    def _hashes(self, symbols: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(block_starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[block_starts + offset].astype(np.uint64)
            ) * GOLDEN_RATIO_64
        return hashes

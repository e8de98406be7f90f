"""Build suffix arrays and compute longest previous factors (LPF) from them.

The LPF of a position is the longest substring starting there that also starts at an earlier
position. In suffix order, the best match is the nearest smaller position on either side
(Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from loanloom.llm.batches import run_start_mask


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) array: how many of those bytes each
    suffix shares with its predecessor. ``starts`` may contain duplicates, for suffixes whose bytes
    are stored only once.
    """
    windows = sliding_window_view(data, depth)
    unique_starts, inverse = np.unique(starts, return_inverse=True)
    buffers = [None, pa.py_buffer(windows[unique_starts])]
    unique_order = pc.sort_indices(
        pa.Array.from_buffers(pa.binary(depth), len(unique_starts), buffers)
    )
    unique_order = unique_order.to_numpy().view(np.int64)
    lcp = _common_prefix_lengths(windows, unique_starts[unique_order])

    ranks = np.empty(len(unique_starts), np.min_scalar_type(len(unique_starts)))
    ranks[unique_order] = np.arange(len(unique_starts))
    order = np.argsort(ranks[inverse], kind="stable")
    ranks = ranks[inverse[order]]
    return order, np.where(run_start_mask(ranks), lcp[ranks], depth)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LPF length of each sorted suffix and the rank of its earlier match.

    ``lcp`` is the LCP array from ``sort_suffixes``. Lengths below ``min_length`` are returned as 0.
    """
    left_length, left_rank = _previous_smaller(positions, lcp, min_length)
    right_length, reversed_rank = _previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    right_length = right_length[::-1]
    right_rank = len(positions) - 1 - reversed_rank[::-1]
    return np.maximum(left_length, right_length), np.where(
        left_length >= right_length, left_rank, right_rank
    )


def _common_prefix_lengths(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the LCP length of each window with its predecessor.

    A short prefix is compared first because most windows differ within a few bytes.
    """
    depth = windows.shape[1]
    pending = np.arange(1, len(starts))
    lcp = np.append(0, np.full(len(pending), depth))
    for width in (16, depth):
        mismatches = (
            windows[starts[pending], :width] != windows[starts[pending - 1], :width]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(pending)), first_mismatch]
        lcp[pending[has_mismatch]], pending = (
            first_mismatch[has_mismatch],
            pending[~has_mismatch],
        )
    return lcp


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and rank of the nearest preceding suffix with a smaller position.

    Uses vectorized binary lifting over a sparse table to skip blocks with no smaller position.
    Strides need not exceed the longest run of suffixes that share ``min_length`` bytes.
    """
    levels, min_positions, min_lcp = [], positions, lcp
    while min_lcp.max() >= min_length:
        stride = 2 ** len(levels)
        levels.append((stride, min_positions, min_lcp))
        min_positions, min_lcp = (
            np.append(values[:stride], np.minimum(values[stride:], values[:-stride]))
            for values in (min_positions, min_lcp)
        )

    rank = np.maximum(np.arange(len(positions)) - 1, 0)
    length = lcp
    for stride, min_positions, min_lcp in reversed(levels):
        can_skip = min_positions[rank] >= positions
        length = np.where(can_skip, np.minimum(length, min_lcp[rank]), length)
        rank = np.maximum(rank - stride * can_skip, 0)
    return length * ((positions[rank] < positions) & (length >= min_length)), rank

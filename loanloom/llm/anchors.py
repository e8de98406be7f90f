"""Partition a corpus's suffixes into buckets so that suffixes with equal prefixes share a bucket.

A suffix's anchor is its minimizer (Roberts et al., 2004): the substring with the smallest hash
within a fixed-length prefix. Suffixes with the same prefix have the same anchor. So do most
adjacent suffixes, which allows a whole run of them to be shuffled as one short piece of text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanloom.llm.batches import (
    GOLDEN_RATIO_64,
    split_by_size,
    expand_ranges,
    sizes_to_offsets,
    to_byte_buffer,
)

# Texts are processed in blocks of this many suffixes so that the hashes fit in the CPU cache.
BLOCK_SUFFIXES = 2**15

_HALF_WIDTH_BITS = np.uint64(32)
_POSITION_MASK = np.uint64(2**32 - 1)


class SuffixRuns(NamedTuple):
    """Runs of ``count`` suffixes that share an anchor, from byte ``start`` of text ``owner``.

    ``lead`` is the anchor's byte offset from the first suffix, and ``bucket`` is its hash.
    """

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


@dataclass(frozen=True)
class AnchorFinder:
    """Finds the anchor in the first ``depth`` bytes of each suffix, skipping shorter suffixes."""

    depth: int

    @property
    def leads(self) -> int:
        """Number of anchor positions: the largest power of two keeping anchors over depth / 3."""
        return 2 ** (max(1, 2 * self.depth // 3).bit_length() - 1)

    def stretches(self, texts: pa.Array) -> Iterator[SuffixRuns]:
        """Yield the suffix runs of non-null texts in order. Splits are independent of batching."""
        data, offsets = to_byte_buffer(texts)
        suffix_counts = np.maximum(np.diff(offsets) - self.depth + 1, 0)
        text_idx, block_idx = expand_ranges(
            np.zeros_like(suffix_counts), -(-suffix_counts // BLOCK_SUFFIXES)
        )
        block_starts = block_idx * BLOCK_SUFFIXES
        block_sizes = (
            np.minimum(suffix_counts[text_idx] - block_starts, BLOCK_SUFFIXES)
            + self.depth
            - 1
        )
        buffer_starts = offsets[text_idx] + block_starts
        for chunk in split_by_size(block_sizes, BLOCK_SUFFIXES):
            blocks = [
                data[pos : pos + length]
                for pos, length in zip(buffer_starts[chunk], block_sizes[chunk])
            ]
            runs = self._in_blocks(
                np.concatenate(blocks), sizes_to_offsets(block_sizes[chunk])
            )
            run_blocks = chunk.start + runs.owner
            yield runs._replace(
                owner=text_idx[run_blocks], start=block_starts[run_blocks] + runs.start
            )

    def _in_blocks(self, data: np.ndarray, offsets: np.ndarray) -> SuffixRuns:
        hashes = _substring_hashes(data, self.depth - self.leads + 1)
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for level in range(self.leads.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(2**level)], minimizers[2**level :])

        ends = offsets[1:] - self.depth + 1
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        block_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_block = boundaries[:-1] < ends[block_idx]
        run_starts = boundaries[:-1][in_block]
        block_idx = block_idx[in_block]
        anchor_pos = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        counts = np.diff(boundaries)[in_block]
        buckets = hashes[anchor_pos].view(np.int64)
        return SuffixRuns(
            block_idx,
            run_starts - offsets[block_idx],
            counts,
            anchor_pos - run_starts,
            buckets,
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of shorter substrings."""
    hashed_len = min(length, 8)
    padded = np.append(data, np.zeros(7, np.uint8))
    words = np.ndarray(len(data) - hashed_len + 1, "<u8", padded, strides=(1,))
    hashes = (words & np.uint64(256**hashed_len - 1)) * GOLDEN_RATIO_64
    while hashed_len < length:
        shift = min(hashed_len, length - hashed_len)
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> _HALF_WIDTH_BITS)
            + hashes[shift:] * GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64
        hashed_len += shift
    return hashes

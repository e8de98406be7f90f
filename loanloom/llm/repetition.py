"""Measure word and line repetition within each text.

Each batch is dictionary-encoded once, and words are then compared as integers. Words are never
converted to Python objects or replaced by hashes, so counts are exact and a long text needs only a
few arrays.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import run_start_mask

# Equal n-grams share their first unit, so they are bucketed by it and sorted one bucket at a time
# to save memory.
_LOTS = 8


@dataclass(frozen=True)
class EncodedUnits:
    """The dictionary-encoded words or lines (units) of a batch of texts, in order.

    ``number`` is each unit's dictionary code, ``owner`` is the index of its text, and ``texts`` is
    the number of texts in the batch.
    """

    number: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace and encode the words."""
        return cls._unless_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split texts on line feeds and encode the non-blank lines."""
        return cls._unless_blank(pc.split_pattern(texts, "\n"))

    def counts(self) -> np.ndarray:
        """Count the units in each text."""
        return self._per_text(self.owner)

    def later_copies(self) -> np.ndarray:
        """Count the units in each text that duplicate an earlier unit of the same text."""
        pairs = np.sort(_pack_pair(self.owner, self.number))
        return self._per_text(pairs[~run_start_mask(pairs)] >> 32)

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Count the units in each text covered by an n-gram of ``width`` that repeats within it."""
        end_text_indices = self.owner[width - 1 :]
        is_within_text = self.owner[: len(end_text_indices)] == end_text_indices
        buckets = self.number[: len(is_within_text)].astype(np.uint8) % _LOTS
        is_covered = np.zeros(len(self.owner), bool)
        for bucket in range(_LOTS):
            starts = self._repeated(
                np.flatnonzero(is_within_text & (buckets == bucket)).astype(np.int32),
                width,
            )
            for offset in range(width):
                is_covered[starts + offset] = True
        return self._per_text(self.owner[is_covered])

    @classmethod
    def _unless_blank(cls, unit_lists: pa.ListArray) -> Self:
        encoded = unit_lists.flatten().dictionary_encode()
        has_word = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(unit_lists), dtype=np.int32), unit_lists.value_lengths()
        )
        is_non_blank = has_word[codes]
        return cls(codes[is_non_blank], text_indices[is_non_blank], len(unit_lists))

    def _repeated(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the start positions of n-grams that repeat within their text.

        N-grams are grouped by text and then by each successive unit, dropping singleton groups.
        """
        group_ids = self.owner[starts]
        for offset in range(width):
            keys = _pack_pair(group_ids, self.number[starts + offset])
            starts = starts[keys.argsort()]
            keys.sort()
            is_group_start = run_start_mask(keys)
            is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
            starts = starts[is_repeated]
            group_ids = is_group_start[is_repeated].cumsum(dtype=np.int32)
        return starts

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                text_indices, np.arange(self.texts + 1, dtype=text_indices.dtype)
            )
        )


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low

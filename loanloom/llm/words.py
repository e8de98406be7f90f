"""Word tokenization and shingle hashing."""

import re
from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from loanloom.llm.batches import from_byte_buffer, sizes_to_offsets, to_byte_buffer

# Matches the seed of Spark's xxhash64, so that shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42

# Matches one block of a long text, extended so that it never splits a word.
_BLOCK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % 2**17)

# Lowercases A-Z, keeps ASCII alphanumerics and non-ASCII bytes, and maps the rest to zero.
_NORMALIZE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()

# UTF-8 lead byte and length of U+0080-U+00BF and U+2000-U+2FFF: quotes, dashes and symbols.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in reading order.

    For each token, ``index`` is its position in the ``distinct`` vocabulary and ``owner`` is the
    position of its source text in the batch.
    """

    distinct: pa.Array
    index: np.ndarray
    owner: np.ndarray
    start_byte: np.ndarray
    end_byte: np.ndarray


def tokenize(texts: pa.Array, at_symbols: bool = False) -> TokenizedTexts:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z.

    With ``at_symbols``, typographic quotes, dashes, spaces and symbols are also delimiters.
    """
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZE_TABLE), np.uint8)
    in_token = normalized != 0
    if at_symbols:
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )

    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[:-1] & in_token[1:]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1

    encoded = from_byte_buffer(
        normalized[in_token], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    text_starts = offsets[text_ids]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        starts - text_starts,
        ends - text_starts,
    )


def compute_shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``length`` consecutive words, joined by spaces.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``length``
    words forms a single shingle.
    """
    return np.concatenate(list(iter_shingle_hash_blocks(text, length)))


def iter_shingle_hash_blocks(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of ``compute_shingle_hashes`` in blocks to limit memory on long texts."""
    words: list[bytes] = []
    is_short = True
    for block in _BLOCK_PATTERN.finditer(text):
        words = words[max(0, len(words) - length + 1) :] + block[0].lower().split()
        is_short &= len(words) < length
        yield _hash_shingles(words, length)
    if is_short:
        yield _hash_shingles(words, len(words))


def _hash_shingles(words: list[bytes], length: int) -> np.ndarray:
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(length)))
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64)

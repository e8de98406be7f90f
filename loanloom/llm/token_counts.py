"""Count tokens per document. Python tasks return only the counts, never the token IDs."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loanloom.llm.batches import (
    split_by_size,
    broadcast_vocabulary,
    from_byte_buffer,
    sizes_to_offsets,
    map_text_batches,
    to_byte_buffer,
)

BATCH_BYTES = 256 * 1024
PIECE_CHARS = 16 * 1024

# Candidate token boundaries: after a word, before whitespace, or between a symbol and a word.
_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[\W_])|(?<=\S)(?=\s)|(?<=[^\w\s])(?=[^\W_])")
_PROBE_CHARS = 128


class _JsonTokenizer:
    """Adapter for a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.separates_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _PieceTokenizer:
    """Adapter for a ``sentencepiece`` model."""

    separates_words = False

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


_AnyTokenizer = _JsonTokenizer | _PieceTokenizer
_TOKENIZERS_BY_EXTENSION = {".json": _JsonTokenizer, ".model": _PieceTokenizer}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = BATCH_BYTES,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed from ``text``.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.
    No special tokens, truncation or padding are applied. Null text is treated as empty, and each
    row is counted independently.

    Encoding uses roughly 100 times a text's size in memory, so texts are split into chunks at the
    first safe boundary after every ``piece_chars`` characters and encoded in batches of about
    ``batch_bytes``. A text with no safe boundary is encoded whole. For a plain byte-level
    tokenizer, every space between two words is a safe boundary, so words that repeat within an
    input batch are extracted first and encoded only once.
    """
    if (kind := Path(tokenizer_file).suffix) not in _TOKENIZERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_TOKENIZERS_BY_EXTENSION)}: {tokenizer_file}"
        )
    spark = docs.sparkSession
    content = broadcast_vocabulary(spark, tokenizer_file)
    n_tokens = map_text_batches(
        spark, partial(_count, kind, content, batch_bytes, piece_chars), "long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


@lru_cache(maxsize=2)
def _load(kind: str, content: bytes) -> _AnyTokenizer:
    return _TOKENIZERS_BY_EXTENSION[kind](content)


def _count(
    kind: str, content: Broadcast, batch_bytes: int, piece_chars: int, texts: pa.Array
) -> pa.Array:
    tokenizer = _load(kind, content.value)
    count_fn = partial(_compute_token_counts, tokenizer, batch_bytes, piece_chars)
    if not tokenizer.separates_words:
        return pa.array(count_fn(texts))

    words, text_bounds = _split_at_spaces(texts)
    indices = words.indices.to_numpy()
    is_repeated = np.bincount(indices, minlength=len(words.dictionary)) > 1
    tokens_per_word = np.zeros(len(is_repeated), np.int64)
    tokens_per_word[is_repeated] = count_fn(words.dictionary.filter(is_repeated))
    is_unique = ~is_repeated[indices]
    data, offsets = to_byte_buffer(words.dictionary.take(indices[is_unique]))
    remaining_texts = from_byte_buffer(
        data, offsets[sizes_to_offsets(is_unique)[text_bounds]]
    )
    return pa.array(
        np.diff(sizes_to_offsets(tokens_per_word[indices])[text_bounds])
        + count_fn(remaining_texts)
    )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that lies between two visible ASCII characters.

    Return the dictionary-encoded words and the offsets that delimit each text's words.
    """
    data, offsets = to_byte_buffer(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def _compute_token_counts(
    tokenizer: _AnyTokenizer, batch_bytes: int, piece_chars: int, texts: pa.Array
) -> np.ndarray:
    chunks, row_indices = [], []
    for row_index, text in enumerate(texts.cast(pa.large_string()).to_pylist()):
        for chunk in _split_at_token_boundaries(tokenizer, text, piece_chars):
            chunks.append(chunk)
            row_indices.append(row_index)
    chunk_sizes = np.array([len(chunk.encode()) for chunk in chunks], np.int64)
    counts = np.zeros(len(texts), np.int64)
    for batch in split_by_size(chunk_sizes, batch_bytes):
        np.add.at(counts, row_indices[batch], tokenizer.lengths(chunks[batch]))
    return counts


def _split_at_token_boundaries(
    tokenizer: _AnyTokenizer, text: str, chunk_chars: int
) -> Iterator[str]:
    start, search_start = 0, chunk_chars
    while boundary := _BOUNDARY.search(text, search_start):
        split_offset = boundary.start()
        resume_offset = _find_resume_offset(tokenizer, text, split_offset)
        if resume_offset is None:
            search_start = split_offset + min(chunk_chars, _PROBE_CHARS)
        else:
            yield text[start:split_offset]
            start = resume_offset
            search_start = resume_offset + chunk_chars
    yield text[start:]


def _find_resume_offset(tokenizer: _AnyTokenizer, text: str, offset: int) -> int | None:
    """Return the next chunk's start, or ``None`` if splitting at ``offset`` changes the token IDs.

    Tokenizers start a new token after a word, but not inside a special token. Some also prepend a
    space to each input, in which case the chunk's leading space must be skipped. Encoding the
    surrounding text with and without the split detects both cases.
    """
    left = text[max(0, offset - _PROBE_CHARS) : offset]
    right = text[offset : offset + _PROBE_CHARS]
    unsplit_ids = tokenizer.ids(left + right)
    left_ids = tokenizer.ids(left)
    for skip_chars in (0, 1) if right.startswith(" ") else (0,):
        if left_ids + tokenizer.ids(right[skip_chars:]) == unsplit_ids:
            return offset + skip_chars
    return None

"""Distributed Wu-Manber search for benchmarks with too many word windows to broadcast.

Only the shift table is broadcast, along with a small Bloom filter per slot of the prefix blocks in
its bucket. A single scan of the documents with this table yields candidate matches, which are then
joined to the partitioned buckets and verified by exact comparison.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from loanloom.llm.batches import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    split_by_size,
    expand_ranges,
    sizes_to_offsets,
    prepare_tasks,
)
from loanloom.llm.rows import DOCUMENT_KEY, collect_document_spans
from loanloom.llm.words import TokenizedTexts, tokenize
from loanloom.llm.wu_manber import find_candidate_starts
from loanloom.operators.joins import Lookup, null_safe_join
from loanloom.workspace import ScratchSpace, scratch_table

# Caps the table at 96 MB (three bytes per slot). A higher load factor only adds false candidates.
MAX_SLOT_BITS = 25

_PAGE_BITS = 12
_WINDOWS_PER_STEP = 2**16
_WINDOW_KEY = ["bucket", "phrase"]


class _ShiftTable(NamedTuple):
    """Broadcast table holding each slot's shortfall (maximum minus safe shift) and prefix bits."""

    lengths: list[int]
    slot_bits: int
    shortfalls: np.ndarray
    prefixes: np.ndarray


class _WindowBlocks:
    """Hashes fixed-length word windows by their prefix and suffix blocks (first and last half)."""

    def __init__(
        self, words: TokenizedTexts, symbols: np.ndarray, length: int, slot_bits: int
    ) -> None:
        self._words = words
        self._symbols = symbols
        self._slot_bits = slot_bits
        self.length = length
        self._block = (length + 1) // 2
        self.longest_shift = min(length - self._block + 1, 255)

    def slots(self, starts: np.ndarray) -> np.ndarray:
        hashes = self._hashes(starts + self.length - self._block)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def prefix_bits(self, starts: np.ndarray) -> np.ndarray:
        nibbles = (self._hashes(starts) * GOLDEN_RATIO_64 >> np.uint64(56)).view(
            np.int64
        )
        return 1 << (nibbles >> 4) | 1 << (nibbles & 15)

    def windows(
        self, source_rows: pa.RecordBatch, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each window's source row, ``start`` within its text, ``bucket`` and ``phrase``."""
        words = self._words
        for offset in range(0, len(starts), _WINDOWS_PER_STEP):
            positions = starts[offset : offset + _WINDOWS_PER_STEP]
            tokens = (
                words.distinct.take(words.index[positions + k])
                for k in range(self.length)
            )
            rows = source_rows.take(words.owner[positions])
            window_columns = {
                "start": positions
                - np.searchsorted(words.owner, words.owner[positions]),
                "bucket": self.slots(positions),
                "phrase": pc.binary_join_element_wise(
                    *(t.cast("binary") for t in tokens), b" "
                ),
            }
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | window_columns
            )

    def _hashes(self, block_starts: np.ndarray) -> np.ndarray:
        hashes = np.full(len(block_starts), self.length, np.uint64)
        for offset in range(self._block):
            hashes = (hashes + self._symbols[block_starts + offset]) * GOLDEN_RATIO_64
        return hashes


def search_partitioned(
    docs: DataFrame, items: DataFrame, window_words: int, total_bytes: int
) -> DataFrame:
    """Return the matched word ``spans`` and benchmark ``items`` for each document with a match.

    ``docs`` has the document key and ``text``. ``items`` has ``name`` and ``text``, and its total
    size is ``total_bytes``. Both ``text`` columns must be non-null, valid UTF-8.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    slot_bits = min(max((4 * total_bytes).bit_length(), _PAGE_BITS), MAX_SLOT_BITS)
    window_schema = StructType.fromDDL("start long, bucket long, phrase binary")
    item_schema = StructType(
        [StructField("name", items.schema["name"].dataType), *window_schema]
    )
    key_fields = (
        StructField(name, docs.schema[name].dataType) for name in DOCUMENT_KEY
    )

    shift_table = spark.sparkContext.broadcast(
        _build_shift_table(items, window_words, slot_bits)
    )
    with ScratchSpace(spark) as scratch:
        candidates = scratch.table(
            docs.mapInArrow(
                partial(_scan_documents, shift_table),
                StructType([*key_fields, *window_schema]),
            )
        )
        shift_table.destroy()
        windows = items.mapInArrow(
            partial(_extract_item_windows, window_words, slot_bits), item_schema
        )
        windows = scratch.table(windows.drop("start").distinct())
        buckets = Lookup(
            scratch.table(windows.select(_WINDOW_KEY).distinct()), _WINDOW_KEY
        )
        matches = scratch.table(buckets.matching(candidates))

        length = F.regexp_count(F.col("phrase").cast("string"), F.lit(" ")) + 1
        spans = collect_document_spans(
            matches.withColumn("stop", F.col("start") + length)
        )
        matched_items = Lookup(windows, _WINDOW_KEY).matching(
            matches.drop("start").distinct()
        )
        item_names = matched_items.groupBy(DOCUMENT_KEY).agg(
            F.collect_set("name").alias("items")
        )
        return scratch_table(null_safe_join(spans, item_names, DOCUMENT_KEY))


def _build_shift_table(
    items: DataFrame, window_words: int, slot_bits: int
) -> _ShiftTable:
    """Build the shift table in pages on the executors, so the driver only collects the result."""
    schema = "length long, slot long, shortfall long, prefixes long"
    entries = items.mapInArrow(
        partial(_generate_table_entries, window_words, slot_bits), schema
    )
    aggregations = F.max("shortfall").alias("shortfall"), F.bit_or("prefixes").alias(
        "prefixes"
    )
    slots = entries.groupBy("slot", "length").agg(*aggregations)
    slots_by_page = slots.withColumn("page", F.shiftright("slot", _PAGE_BITS)).groupBy(
        "page"
    )
    schema = "page long, lengths array<long>, shortfalls binary, prefixes binary"
    pages = slots_by_page.applyInArrow(_fill_page, schema)

    shape = 2 ** (slot_bits - _PAGE_BITS), 2**_PAGE_BITS
    lengths = set()
    shortfalls = np.zeros(shape, np.uint8)
    prefixes = np.zeros(shape, np.uint16)
    for page, page_lengths, *buffers in pages.toLocalIterator():
        lengths.update(page_lengths)
        for table, buffer in zip((shortfalls, prefixes), buffers):
            table[page] = np.frombuffer(buffer, table.dtype)
    return _ShiftTable(sorted(lengths), slot_bits, shortfalls.ravel(), prefixes.ravel())


def _fill_page(entries: pa.Table) -> pa.Table:
    slot_offsets = entries["slot"].to_numpy() % 2**_PAGE_BITS
    shortfalls, prefixes = np.zeros((2, 2**_PAGE_BITS), np.int64)
    np.maximum.at(shortfalls, slot_offsets, entries["shortfall"].to_numpy())
    np.bitwise_or.at(prefixes, slot_offsets, entries["prefixes"].to_numpy())
    page = {
        "page": entries["page"][0].as_py(),
        "lengths": entries["length"].unique().to_pylist(),
        "shortfalls": shortfalls.astype(np.uint8).tobytes(),
        "prefixes": prefixes.astype(np.uint16).tobytes(),
    }
    return pa.Table.from_pylist([page])


def _iter_hashed_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    """Yield rows without ``text``, their words, and word hashes that are stable across tasks."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            words = tokenize(batch["text"][row_slice])
            hashes = np.fromiter(
                map(xxh64_intdigest, words.distinct.to_pylist()), np.uint64
            )
            yield batch[row_slice].drop_columns("text"), words, hashes[words.index]


def _patterns(
    window_words: int, slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, _WindowBlocks, np.ndarray]]:
    """Yield the item rows, blocks and window start positions for each slice and window length."""
    for items, words, symbols in _iter_hashed_words(batches):
        word_counts = np.bincount(words.owner, minlength=len(items))
        offsets = sizes_to_offsets(word_counts)
        lengths = np.minimum(word_counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            _, starts = expand_ranges(
                offsets[item_indices], offsets[item_indices + 1] - length + 1
            )
            yield items, _WindowBlocks(words, symbols, length, slot_bits), starts


def _extract_item_windows(
    window_words: int, slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, blocks, starts in _patterns(window_words, slot_bits, batches):
        yield from blocks.windows(items, starts)


def _generate_table_entries(
    window_words: int, slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, blocks, starts in _patterns(window_words, slot_bits, batches):
        for shift in range(blocks.longest_shift):
            entries = {
                "length": np.full_like(starts, blocks.length),
                "slot": blocks.slots(starts - shift),
                "shortfall": np.full_like(starts, blocks.longest_shift - shift),
                "prefixes": (
                    np.zeros_like(starts) if shift else blocks.prefix_bits(starts)
                ),
            }
            yield pa.record_batch(entries)


def _scan_documents(
    sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lengths, slot_bits, shortfalls, prefixes = sieve.value

    def get_shifts(blocks: _WindowBlocks, starts: np.ndarray) -> np.ndarray:
        return blocks.longest_shift - shortfalls[blocks.slots(starts)].astype(np.int64)

    for docs, words, symbols in _iter_hashed_words(batches):
        for length in lengths:
            blocks = _WindowBlocks(words, symbols, length, slot_bits)
            starts = find_candidate_starts(
                len(symbols) - length + 1, partial(get_shifts, blocks)
            )
            required_bits = blocks.prefix_bits(starts)
            is_candidate = (
                prefixes[blocks.slots(starts)] & required_bits == required_bits
            )
            is_candidate &= words.owner[starts] == words.owner[starts + length - 1]
            yield from blocks.windows(docs, starts[is_candidate])

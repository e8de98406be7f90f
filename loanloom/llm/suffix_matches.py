"""Per-partition steps of substring deduplication: sort suffix runs and find the duplicates.

A run row holds the document key, the ``start`` of its first suffix, its anchor's offset (``lead``)
and ``bucket``, and the ``bytes`` that its suffixes begin with. A match row holds the document key
and a ``[start, stop)`` byte range, which is either a duplicate (``is_copy``) or the source of one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.anchors import AnchorFinder
from loanloom.llm.batches import (
    split_by_size,
    run_start_mask,
    expand_ranges,
    sizes_to_offsets,
    to_byte_buffer,
)
from loanloom.llm.rows import DOCUMENT_KEY
from loanloom.llm.suffix_arrays import longest_previous_factors, sort_suffixes

# Columns that follow the document key. Runs and matches share a schema, with unused columns null.
ANCHOR_SCHEMA = "start long, bucket long"
RESULT_SCHEMA = (
    "start long, lead long, bucket long, bytes binary, stop long, is_copy boolean"
)

_SUFFIX_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "lead", "bucket", "bytes"]
_SUFFIXES_PER_SORT = 2**13
_RUNS_PER_BATCH = 2**11


def list_anchors(
    anchors: AnchorFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``start`` and ``bucket`` of every suffix run in each document's ``text``."""
    for batch in batches:
        anchor_batches = (
            _with_document_key(batch, runs.owner, start=runs.start, bucket=runs.bucket)
            for runs in anchors.stretches(batch["text"])
        )
        yield from _coalesce_batches(anchor_batches)


def match_nearby(
    anchors: AnchorFinder, cell_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's candidate runs (``suspects``) and deduplicate them map-side.

    This limits skew: a text that makes up a third of the corpus, or a long repetition of one byte,
    is shuffled only once per few thousand runs.
    """
    for runs in _coalesce_batches(
        chunk for batch in batches for chunk in _extract_candidate_runs(anchors, batch)
    ):
        sorted_runs = runs.sort_by("bucket")
        is_cell_start = run_start_mask(sorted_runs["bucket"].to_numpy())
        is_cell_start[::cell_size] = True
        yield from _match_within_cells(
            sorted_runs, is_cell_start, np.ones(len(sorted_runs), bool), anchors.depth
        )


def match_cells(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates among runs sorted by ``cell``. A cell may be part of a ``split`` bucket."""

    def match_batch(cells: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_split = cells["split"].to_numpy(zero_copy_only=False)
        return _match_within_cells(
            cells, run_start_mask(cells["cell"].to_numpy()), is_split, depth
        )

    buffered = []
    for chunk in _split_batches(batches):
        runs = pa.concat_batches([*buffered, chunk])
        last_cell_start = np.flatnonzero(run_start_mask(runs["cell"].to_numpy())).max(
            initial=0
        )
        if last_cell_start:
            yield from match_batch(runs[:last_cell_start])
        buffered = [runs[last_cell_start:]]
    for runs in buffered:
        yield from match_batch(runs)


def _extract_candidate_runs(
    anchors: AnchorFinder, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_byte_buffer(batch["text"])
    # Slice a bytes object, because Arrow never releases a memoryview passed to it as a value.
    text_bytes = data.tobytes()
    candidate_starts = batch["suspects"]
    candidate_keys = np.sort(
        candidate_starts.value_parent_indices().to_numpy() << 32
        | candidate_starts.flatten().to_numpy()
    )
    for runs in anchors.stretches(batch["text"]):
        run_keys = runs.owner << 32 | runs.start
        is_candidate = (
            candidate_keys[np.searchsorted(candidate_keys, run_keys, "right") - 1]
            == run_keys
        )
        doc_index, start, count, lead, bucket = (
            column[is_candidate] for column in runs
        )
        byte_starts = offsets[doc_index] + start
        byte_stops = byte_starts + count + anchors.depth - 1
        slices = [
            text_bytes[a:b] for a, b in zip(byte_starts.tolist(), byte_stops.tolist())
        ]
        run_bytes = pa.array(slices, pa.binary())
        yield _with_document_key(
            batch, doc_index, start=start, lead=lead, bucket=bucket, bytes=run_bytes
        )


def _match_within_cells(
    runs: pa.RecordBatch,
    is_cell_start: np.ndarray,
    needs_next_round: np.ndarray,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches within each cell, along with the runs that remain unresolved.

    A run is unresolved if it is flagged in ``needs_next_round`` and still has a first occurrence.
    """
    encoded = runs["bytes"].dictionary_encode()
    data, offsets = to_byte_buffer(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    byte_starts = offsets[codes]
    suffix_counts = np.diff(offsets)[codes] - depth + 1
    is_singleton = is_cell_start & np.append(is_cell_start[1:], True)
    compared_counts = np.where(is_singleton, 0, suffix_counts)
    run_indices, suffix_offsets = expand_ranges(
        np.zeros_like(compared_counts), compared_counts
    )
    run_positions = _corpus_positions(runs)
    starts = byte_starts[run_indices] + suffix_offsets
    positions = run_positions[run_indices] + suffix_offsets

    is_copy, is_source = np.zeros((2, len(run_indices)), bool)
    cell_bounds = np.unique(
        sizes_to_offsets(compared_counts)[np.append(is_cell_start, True)]
    )
    for chunk in split_by_size(np.diff(cell_bounds), _SUFFIXES_PER_SORT):
        order, lcp = sort_suffixes(
            data, starts[cell_bounds[chunk.start] : cell_bounds[chunk.stop]], depth
        )
        sorted_indices = cell_bounds[chunk.start] + order
        lpf, source_ranks = longest_previous_factors(
            positions[sorted_indices], lcp, depth
        )
        is_copy[sorted_indices] = lpf >= depth
        is_source[sorted_indices[source_ranks[lpf >= depth]]] = True

    has_first_occurrence = (
        np.bincount(run_indices[is_copy], minlength=len(suffix_counts)) < suffix_counts
    )
    unresolved_rows = np.flatnonzero(needs_next_round & has_first_occurrence)
    # Duplicate rows of a document produce identical runs, so pass only one to the next round.
    unresolved_rows = unresolved_rows[
        np.unique(run_positions[unresolved_rows], return_index=True)[1]
    ]
    results = [runs.select(_SUFFIX_RUN_COLUMNS).take(unresolved_rows)]
    for copy_flag, mask in ((True, is_copy), (False, is_source & ~is_copy)):
        match_rows = run_indices[mask]
        match_positions = positions[mask]
        first_indices = np.flatnonzero(np.diff(match_positions, prepend=-2) != 1)
        start = match_positions[first_indices] % 2**32
        stop = start + np.diff(first_indices, append=len(match_positions)) + depth - 1
        copy_flags = np.full(len(first_indices), copy_flag)
        results.append(
            _with_document_key(
                runs,
                match_rows[first_indices],
                start=start,
                stop=stop,
                is_copy=copy_flags,
            )
        )
    combined = pa.concat_tables(map(pa.table, results), promote_options="default")
    yield from combined.combine_chunks().to_batches()


def _corpus_positions(runs: pa.RecordBatch) -> np.ndarray:
    """Pack each run's document rank (high bits, null ids last) and start (low bits) together."""
    id_ranks, hash_ranks = (
        pc.rank(runs[key], tiebreaker="dense").to_numpy() for key in DOCUMENT_KEY
    )
    _, doc_ranks = np.unique(
        id_ranks << np.uint64(32) | hash_ranks, return_inverse=True
    )
    return doc_ranks << 32 | runs["start"].to_numpy()


def _with_document_key(
    source: pa.RecordBatch, row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {key: source[key].take(row_indices) for key in DOCUMENT_KEY} | columns
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RUNS_PER_BATCH):
            yield batch[start : start + _RUNS_PER_BATCH]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_rows = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (n_rows := n_rows + len(batch)) >= _RUNS_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield pa.concat_batches(buffered)

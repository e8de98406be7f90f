"""Read multiline CSV records in parallel, keeping large files split across tasks.

A line alone does not show whether it starts inside a quoted field. Each line is therefore
classified for both cases, making it a transition in a state machine with two states: inside and
outside quotes. Tasks pack their lines into chunks and evaluate each chunk from both states. A prefix
scan over these summaries, one small row per chunk, resolves each chunk's actual starting state.
Records are then assembled locally, and only fragments of records that span chunks are shuffled.
By contrast, Spark's ``multiLine`` option reads each file in a single task and lets an unmatched
quote consume subsequent records.

If a record's quotes never close, or close in the middle of a field, its first line is emitted as a
record on its own and parsing resumes outside quotes on the next line. This needs no extra state:
the lines between the first line and the malformed one have an even number of quotes, so they
cannot open another multiline record.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import Lookup
from loanloom.sources.csv_files import (
    has_unclosed_quote,
    is_complete_record,
    add_file_metadata,
)
from loanloom.workspace import ScratchSpace, ship_package

# Transition bit flags. Starting inside quotes, a line stays inside, closes its record or (neither
# bit set) makes the record malformed. Starting outside quotes, it may open a multiline record.
_STAYS, _CLOSES, _OPENS = 1, 2, 4

_CHUNK_KEY = ["file_name", "block", "serial"]
# The ``mark`` fields describe boundary lines, i.e. lines not flagged ``_STAYS``. The ``ends_from``
# fields indicate whether the chunk ends inside quotes for each starting state.
_CHUNK_SCHEMA = (
    "file_name string, block long, serial long, lines array<string>, kinds binary, size long, "
    "last_mark long, first_mark_closes boolean, ends_from_outside boolean, ends_from_inside boolean"
)
_FRAGMENT_SCHEMA = "file_name string, first_line long, from_line long, line_count long, text string, whole boolean"


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the lines of each file in order, preserving LF, CRLF and CR line endings.

    Files are split on LF, so a file with only CR line endings is read by a single task.
    """
    terminated_text = F.concat(F.make_valid_utf8("line_text"), F.lit("\n"))
    lines = F.regexp_extract_all(terminated_text, F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
    text_df = add_file_metadata(spark.read.text(path, lineSep="\n"))
    return text_df.select("file_name", "block", F.explode(lines).alias("line"))


def assemble_records(lines_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assemble the lines from ``read_text`` into CSV records.

    Every line belongs to exactly one record. A file's first line is its own record, as is a blank
    line between records. The result has the columns ``file_name``, ``first_line``, ``line_count``
    and ``text``, and is backed by a table in ``scratch``.
    """
    ship_package(lines_df.sparkSession)
    classified_df = lines_df.withColumn(
        "kind", _classify_line(_strip_line_ending(F.col("line")))
    )
    chunks_df = scratch.table(classified_df.mapInArrow(_pack_chunks, _CHUNK_SCHEMA))
    chunks_with_context_df = Lookup(
        scratch.table(_compute_chunk_context(chunks_df)), _CHUNK_KEY
    ).attach(chunks_df)

    single_chunk_df = (
        chunks_with_context_df.mapInArrow(_split_chunks, _FRAGMENT_SCHEMA)
        .where("whole")
        .drop("from_line", "whole")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("from_line", "text")))[
        "text"
    ]
    multi_chunk_df = (
        chunks_with_context_df.where(
            F.col("opened_at").isNotNull() | F.col("closes_later")
        )
        .mapInArrow(_split_chunks, _FRAGMENT_SCHEMA)
        .where(~F.col("whole"))
        .groupBy("file_name", "first_line")
        .agg(F.sum("line_count"), F.array_join(sorted_fragments, ""))
    )
    return single_chunk_df.union(multi_chunk_df).withColumn(
        "text", _strip_line_ending(F.col("text"))
    )


def _strip_line_ending(text: Column) -> Column:
    return F.rtrim(text, F.lit("\r\n"))


def _classify_line(line: Column) -> Column:
    quote_prefixed = F.concat(F.lit('"'), line)
    flags = (
        is_complete_record(quote_prefixed).cast("int") * _CLOSES
        + has_unclosed_quote(line).cast("int") * _OPENS
    )
    stays_in_quotes = ~line.contains('"') | has_unclosed_quote(quote_prefixed)
    return F.when(stays_in_quotes, _STAYS).otherwise(flags).cast("byte")


def _compute_chunk_context(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's parsing context from the other chunks in its file.

    ``start`` is the chunk's first line number, ``opened_at`` is the first line of any record still
    open at that point, and ``closes_later`` is whether a record open at the chunk's end is closed
    in a later chunk. A chunk preserves, toggles or resets the quote state, so the starting state is
    the value of the last reset with all subsequent toggles applied.
    """
    asc_window = Window.partitionBy("file_name").orderBy("block", "serial")
    desc_window = Window.partitionBy("file_name").orderBy(
        F.desc("block"), F.desc("serial")
    )
    cumulative_window, preceding_window = (
        asc_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    state_from_outside = F.col("ends_from_outside")
    state_from_inside = F.col("ends_from_inside")
    cumulative_df = chunks_df.withColumns(
        {
            "start": F.sum("size").over(cumulative_window) - F.col("size") + 1,
            "flips": F.count_if(state_from_outside & ~state_from_inside).over(
                cumulative_window
            ),
        }
    )
    reset_value = F.when(
        state_from_outside == state_from_inside,
        state_from_inside.cast("long") + F.col("flips"),
    )
    last_reset = F.zeroifnull(
        F.last(reset_value, ignorenulls=True).over(preceding_window)
    )
    starts_in_quotes = (last_reset + F.lag("flips", 1, 0).over(asc_window)) % 2 == 1
    last_boundary = F.max(F.col("start") + F.col("last_mark")).over(preceding_window)
    return cumulative_df.select(
        *_CHUNK_KEY,
        "start",
        F.when(starts_in_quotes, last_boundary).alias("opened_at"),
        F.last("first_mark_closes", ignorenulls=True)
        .over(following_window)
        .alias("closes_later"),
    )


def _find_record_spans(
    line_flags: np.ndarray, record_start: int | None
) -> tuple[list[tuple[int, int]], int | None]:
    """Return inclusive line spans of closed multiline records, and the start of any open record."""
    spans = []
    boundaries = np.flatnonzero(line_flags != _STAYS)
    for line_index, flags in zip(boundaries.tolist(), line_flags[boundaries].tolist()):
        if record_start is not None and flags & _CLOSES:
            spans.append((record_start, line_index))
            record_start = None
        else:
            record_start = line_index if flags & _OPENS else None
    return spans, record_start


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per run of consecutive lines from the same file block within a batch."""
    chunk_ids, previous_block_key = count(), None
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[column]).run_ends
            for column in ("file_name", "block")
        )
        for start, stop in pairwise([0, *np.union1d(*run_ends)]):
            batch_slice = batch[start:stop]
            file_name = batch_slice["file_name"][0].as_py()
            block = batch_slice["block"][0].as_py()
            line_flags = batch_slice["kind"].to_numpy().copy()
            if block == 0 and (file_name, block) != previous_block_key:
                line_flags[0] = 0
            previous_block_key = file_name, block
            boundaries = np.flatnonzero(line_flags != _STAYS).tolist()
            first_boundary_closes = (
                bool(line_flags[boundaries[0]] & _CLOSES) if boundaries else None
            )
            chunk = {
                "file_name": [file_name],
                "block": [block],
                "serial": [next(chunk_ids)],
                "lines": pa.ListArray.from_arrays(
                    [0, len(batch_slice)], batch_slice["line"]
                ),
                "kinds": [line_flags.tobytes()],
                "size": [len(batch_slice)],
                "last_mark": pa.array(
                    [boundaries[-1] if boundaries else None], pa.int64()
                ),
                "first_mark_closes": pa.array([first_boundary_closes], pa.bool_()),
                "ends_from_outside": [
                    _find_record_spans(line_flags, None)[1] is not None
                ],
                "ends_from_inside": [_find_record_spans(line_flags, -1)[1] is not None],
            }
            yield pa.record_batch(chunk)


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lines, chunk in zip(
            batch["lines"], batch.drop_columns("lines").to_pylist()
        ):
            yield _extract_fragments(lines.values, chunk)


def _extract_fragments(lines: pa.Array, chunk: dict) -> pa.RecordBatch:
    """Split a chunk into one fragment per record. Only the first and last can be incomplete."""
    num_lines = len(lines)
    chunk_start = chunk["start"]
    record_start = (
        None if chunk["opened_at"] is None else chunk["opened_at"] - chunk_start
    )
    spans, record_start = _find_record_spans(
        np.frombuffer(chunk["kinds"], np.int8), record_start
    )
    has_continuation = record_start is not None and bool(chunk["closes_later"])
    record_start_by_line = np.arange(num_lines)
    for first, last in (
        [*spans, (record_start, num_lines)] if has_continuation else spans
    ):
        record_start_by_line[max(first, 0) : last + 1] = first

    record_starts, fragment_starts = np.unique(record_start_by_line, return_index=True)
    offsets = np.append(fragment_starts, num_lines)
    is_complete = record_starts >= 0
    is_complete[-1] &= not has_continuation
    fragments = {
        "file_name": pa.repeat(chunk["file_name"], len(record_starts)),
        "first_line": chunk_start + record_starts,
        "from_line": chunk_start + fragment_starts,
        "line_count": np.diff(offsets),
        "text": pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), ""
        ),
        "whole": is_complete,
    }
    return pa.record_batch(fragments)

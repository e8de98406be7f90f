"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash over the hashes of neighbouring lines is computed at each line boundary, and texts
are split at its local minima (Bjorner, Blass and Gurevich, "Content-dependent chunking for
differential compression", 2010). A split point depends only on the nearby lines, so a duplicated
passage produces the same chunks wherever it appears. Only its first and last few lines may be
chunked with the surrounding text. A short passage may not contain a complete chunk, so paragraphs
(runs of one or more lines above a word threshold) are also compared, regardless of chunk
boundaries. Everything is implemented with native Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    let,
    merge_ranges,
    doc_id_sort_key,
    with_struct_fields,
)
from loanloom.operators.joins import Lookup
from loanloom.workspace import ScratchSpace, scratch_table

PARAGRAPH_WORDS = 50


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of at least ``min_lines`` lines, averaging ``2 * min_lines - 1``.

    ``window`` is the number of lines that the rolling hash covers.
    """

    min_lines: int = 2
    window: int = 2

    def __post_init__(self) -> None:
        if self.min_lines < 2 or not 1 <= self.window <= 64:
            raise ValueError("chunks need at least 2 lines, and the window 1 to 64")

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into arrays of lines. A text shorter than ``min_lines`` is one chunk."""

        def to_chunks(lines: Column) -> Column:
            return F.transform(
                self.spans(lines),
                lambda span: _select_lines(lines, _line_numbers(span)),
            )

        return let(F.split(text, "\n"), to_chunks)

    def spans(self, lines: Column) -> Column:
        """Return the packed span of line numbers for each chunk of ``lines``."""

        def starts_to_spans(starts: Column) -> Column:
            def make_span(start: Column, idx: Column) -> Column:
                stop = F.coalesce(F.get(starts, idx + 1), F.array_size(lines))
                return _pack_span(start, stop - 1)

            return F.transform(starts, make_span)

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(let(hashes, self._rolling_hashes), self._starts), starts_to_spans
        )

    def _rolling_hashes(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of the window around the boundary before each line."""

        def hash_window(_: Column, idx: Column) -> Column:
            start = idx - self.window // 2
            line_hashes = (
                F.coalesce(F.get(hashes, start + k), F.lit(0))
                for k in range(self.window)
            )
            return reduce(
                lambda acc, line_hash: _rotate_left(acc).bitwiseXOR(line_hash),
                line_hashes,
            )

        return F.transform(hashes, hash_window)

    def _starts(self, hashes: Column) -> Column:
        def is_start(idx: Column) -> Column:
            is_boundary = idx.between(self.min_lines, n_lines - self.min_lines)
            value = hashes[idx]
            for k in range(1, self.min_lines):
                is_boundary &= (value < F.get(hashes, idx - k)) & (
                    value <= F.get(hashes, idx + k)
                )
            return (idx == 0) | is_boundary

        n_lines = F.array_size(hashes)
        return F.filter(F.sequence(F.lit(0), n_lines - 1), is_start)


def remove_repeated_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    paragraph_words: int | None = PARAGRAPH_WORDS,
) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence by ``doc_id``, then position.

    Runs of whole lines with more than ``paragraph_words`` words are also deduplicated; pass
    ``None`` to disable this. These paragraphs exclude surrounding blank lines, and a repeat that
    overlaps its first occurrence is not treated as a duplicate. Hashes only identify candidates: a
    chunk or paragraph is removed only if it is byte-identical to an earlier one.

    All rows are returned, with ``text`` rewritten and ``n_chars`` updated if present. Two columns
    are added, overwriting any with the same name: ``chunks_removed`` (chunker output only) and
    ``lines_removed`` (including paragraphs).

    Null texts, short single-line texts and whitespace-only chunks are left unchanged. Any other
    exact duplicate of an earlier text becomes empty. Rows with the same ID and text are treated as
    one document and get the same result. Null IDs sort last, and ties are broken by text hash.
    Texts are never truncated, and the cost is linear in their length.
    """
    if paragraph_words is not None and paragraph_words < 0:
        raise ValueError("a paragraph cannot have a negative number of words")
    rows = with_document_key(docs)
    removals = Lookup(
        _find_duplicate_spans(rows.drop("row"), chunker, paragraph_words), DOCUMENT_KEY
    )
    unchanged = _make_result_struct(F.col("text"), F.lit(0), F.lit(0))
    rewritten = _apply_to_lines(
        lambda lines: _remove_spans(lines, F.col("removed"), chunker)
    )
    result_struct = F.when(F.col("removed").isNull(), unchanged).otherwise(rewritten)
    result = with_struct_fields(removals.attach(rows), result_struct, "row.*")
    if "n_chars" not in docs.columns:
        return result
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_changed = F.col("lines_removed") > 0
    return result.withColumn(
        "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
    )


def _find_duplicate_spans(
    rows: DataFrame, chunker: Chunker, paragraph_words: int | None
) -> DataFrame:
    """Return one row per document with duplicate spans, listing them in ``removed``."""

    def hash_spans(lines: Column) -> Column:
        def with_hash(span: Column) -> Column:
            return F.struct(
                span.alias("span"), _chunk_hash(_span_text(lines, span)).alias("hash")
            )

        spans = F.filter(
            _chunk_spans(lines, chunker),
            lambda span: _span_text(lines, span).rlike(r"\S"),
        )
        if paragraph_words is not None:
            spans = F.array_union(spans, _paragraph_spans(lines, paragraph_words))
        return F.transform(spans, with_hash)

    with ScratchSpace(rows.sparkSession) as scratch:
        exploded = rows.select(
            *DOCUMENT_KEY, F.inline_outer(_apply_to_lines(hash_spans))
        )
        hashed = scratch.table(exploded.where(F.col("span").isNotNull()))
        duplicate_hashes = (
            hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
        )
        candidates = scratch.table(
            Lookup(scratch.table(duplicate_hashes), ["hash"]).matching(hashed)
        )
        matches = scratch.table(_with_first_occurrence(candidates, "hash", scratch))

        collisions = Lookup(
            scratch.table(_find_hash_collisions(matches, rows, scratch)), ["source"]
        )
        if not collisions.table.isEmpty():
            # Regroup the spans affected by hash collisions by their exact content.
            with_content = _with_content(collisions.matching(matches), rows, scratch)
            exact_matches = _with_first_occurrence(
                scratch.table(with_content), "content", scratch
            )
            matches = collisions.unmatched(matches).unionByName(exact_matches)
        removed = F.collect_set("span").alias("removed")
        return scratch_table(
            matches.where(_is_after_source()).groupBy(DOCUMENT_KEY).agg(removed)
        )


def _with_first_occurrence(
    spans: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``source`` document and ``source_span`` of the first occurrence of each ``key``."""
    earliest = scratch.table(
        spans.groupBy(key).agg(F.min(doc_id_sort_key("span")).alias("first"))
    )
    source = F.struct(*(F.col("first")[name].alias(name) for name in DOCUMENT_KEY))
    source_cols = source.alias("source"), F.col("first.span").alias("source_span")
    return (
        Lookup(earliest, [key])
        .matching(spans)
        .select(*DOCUMENT_KEY, "span", *source_cols)
    )


def _is_after_source() -> Column:
    """Return whether a span is in a later document or starts after its source span ends."""
    (first, _), (_, source_last) = _unpack_span(F.col("span")), _unpack_span(
        F.col("source_span")
    )
    return (F.struct(*DOCUMENT_KEY) != F.col("source")) | (first > source_last)


def _find_hash_collisions(
    claims: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return source documents with a span that matches another by hash but not by content.

    Overlapping spans would repeat a passage of short lines many times, so neighbouring spans with
    the same source and offset are merged into a maximal run and compared once. Each task shuffles
    only the min and max content per run, so heavily duplicated runs do not cause skew.
    """
    (first, last), (source_first, _) = _unpack_span(F.col("span")), _unpack_span(
        F.col("source_span")
    )
    range_cols = {"start": first, "stop": last + 1, "shift": first - source_first}
    duplicates = claims.where(_is_after_source()).withColumns(range_cols)
    start = F.col("start")
    end = F.col("stop") - 1
    shift = F.col("shift")
    runs = merge_ranges(duplicates, [*DOCUMENT_KEY, "source", "shift"]).withColumns(
        {
            "span": _pack_span(start, end),
            "source_span": _pack_span(start - shift, end - shift),
        }
    )
    original = F.col("source").withField("span", F.col("source_span"))
    duplicate_and_original = F.inline(
        F.array(F.struct(*DOCUMENT_KEY, "span"), original)
    )
    occurrences = runs.select("source", "source_span", duplicate_and_original)
    return (
        _with_content(occurrences, rows, scratch)
        .groupBy("source", "source_span")
        .agg((F.min("content") != F.max("content")).alias("differs"))
        .where("differs")
        .select("source")
        .distinct()
    )


def _with_content(
    claims: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate the span matches and add their ``content``, splitting each text only once."""
    match_struct = F.struct("span", "source", "source_span")
    matches_by_doc = claims.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(match_struct).alias("asked")
    )
    span = F.col("span")
    content = F.array_join(
        F.slice("lines", _unpack_span(span)[0] + 1, _span_length(span)), "\n"
    )
    return (
        Lookup(scratch.table(matches_by_doc), DOCUMENT_KEY)
        .matching(rows)
        .withColumn("lines", F.split("text", "\n"))
        .select(*DOCUMENT_KEY, "lines", F.inline("asked"))
        .withColumn("content", content)
        .drop("lines")
    )


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _chunk_spans(lines: Column, chunker: Chunker) -> Column:
    return F.filter(
        chunker.spans(lines), lambda span: _span_length(span) >= chunker.min_lines
    )


def _paragraph_spans(lines: Column, word_threshold: int) -> Column:
    """Return the shortest spans over ``word_threshold`` words from and to each non-blank line.

    The spans inside a longer passage cover all of it, regardless of the surrounding text. Words are
    split on ASCII whitespace.
    """

    def repeat_per_word(line: Column, line_number: Column) -> Column:
        # Limit the split: once a line exceeds the threshold, extra words do not affect any span.
        tokens = F.split(line, r"\s+", word_threshold + 2)
        return F.array_repeat(line_number, F.array_size(F.array_remove(tokens, "")))

    def build_spans(word_to_line: Column) -> Column:
        def make_span(first: Column, word_idx: Column) -> Column:
            last = F.get(word_to_line, word_idx + word_threshold)
            starts_line = ~first.eqNullSafe(F.get(word_to_line, word_idx - 1))
            ends_line = ~last.eqNullSafe(
                F.get(word_to_line, word_idx + (word_threshold + 1))
            )
            return F.when(starts_line | ends_line, _pack_span(first, last))

        return F.array_compact(F.transform(word_to_line, make_span))

    return let(F.flatten(F.transform(lines, repeat_per_word)), build_spans)


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(_select_lines(lines, _line_numbers(span)), "\n")


def _remove_spans(lines: Column, removed_spans: Column, chunker: Chunker) -> Column:
    def build_result(kept_indices: Column) -> Column:
        n_chunks = F.array_size(
            F.array_intersect(_chunk_spans(lines, chunker), removed_spans)
        )
        text = F.array_join(_select_lines(lines, kept_indices), "\n")
        return _make_result_struct(
            text, n_chunks, F.array_size(lines) - F.array_size(kept_indices)
        )

    removed_indices = let(F.sort_array(removed_spans), _covered_line_numbers)
    return let(
        F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices),
        build_result,
    )


def _covered_line_numbers(spans: Column) -> Column:
    """Expand sorted ``spans`` into line numbers, starting each after the previous span's end."""

    def expand_span(span: Column, idx: Column) -> Column:
        (first, last), (_, prev_last) = _unpack_span(span), _unpack_span(
            F.get(spans, idx - 1)
        )
        start = F.greatest(first, prev_last + 1)
        return F.when(start <= last, F.sequence(start, last))

    return F.flatten(F.array_compact(F.transform(spans, expand_span)))


def _make_result_struct(text: Column, chunks: Column, lines: Column) -> Column:
    removal_counts = chunks.alias("chunks_removed"), lines.alias("lines_removed")
    return F.struct(text.alias("text"), *removal_counts)


def _pack_span(first: Column, last: Column) -> Column:
    """Pack two line numbers into a long. Spark's set functions are quadratic on struct arrays."""
    return F.shiftleft(first.cast("long"), 32) + last


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")


def _span_length(span: Column) -> Column:
    first, last = _unpack_span(span)
    return last - first + 1


def _line_numbers(span: Column) -> Column:
    return F.sequence(*_unpack_span(span))


def _select_lines(lines: Column, indices: Column) -> Column:
    # Avoid F.slice: inside a higher-order function, it copies the whole array on every call.
    return F.transform(indices, lambda idx: lines[idx])


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    return let(F.split("text", "\n"), func)


def _rotate_left(bits: Column) -> Column:
    return let(bits, lambda b: F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63)))

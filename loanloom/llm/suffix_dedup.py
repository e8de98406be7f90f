"""Remove long substrings that occur more than once in a corpus, at any byte offset.

Implements the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022), without building a global suffix array:

1. Suffixes are bucketed by anchor. Most buckets hold a single run of consecutive suffixes from one
   text, and counting hashes filters those out before any text is shuffled.
2. The remaining buckets are sorted into suffix arrays. A suffix whose longest previous factor is
   long enough is a duplicate, and the suffix that this factor points to is its source.
3. An oversized bucket is split into cells that are sorted separately. The first occurrences in each
   cell go into another round, where suffixes must match on more bytes around the anchor to share a
   bucket.

Hashes only determine which suffixes are sorted together. Matches always compare the actual bytes.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanloom.llm import suffix_matches
from loanloom.llm.anchors import AnchorFinder
from loanloom.llm.batches import prepare_tasks
from loanloom.llm.rows import (
    DOCUMENT_KEY,
    collect_document_spans,
    with_document_key,
    let,
    with_struct_fields,
)
from loanloom.operators.joins import Lookup
from loanloom.settings import get_shuffle_partitions
from loanloom.workspace import ScratchSpace, scratch_table

MIN_BYTES = 200
RUNS_PER_CELL = 512

_NARROWING_FACTOR = 4
_BUCKETS_PER_SLOT = 16
_MAX_UTF8_CHAR_BYTES = 4


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    cell_stretches: int = RUNS_PER_CELL,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id`` and then by offset. Matches are computed on the original
    input. They may overlap or lie within one document, but never span documents. If ``keep_first``
    is false, the first occurrence is removed too. Every row is returned with these columns, which
    overwrite any with the same names:

    - ``n_bytes`` and ``n_removed``: the UTF-8 size of the text and the number of bytes removed.
    - ``removed_spans``: the merged ``[start, stop)`` byte ranges that were removed.
    - ``kept_bytes``: the remaining bytes, concatenated. May contain partial characters.
    - ``text``: the same without partial characters. ``n_chars``, if present, is updated to match.

    A null text has zero bytes and stays null. Rows with the same id and text are one document and
    get the same result. Null ids sort last, and ties are broken by text hash. Texts are searched
    in blocks and never truncated. Each sort is limited to roughly ``cell_stretches`` suffix runs.
    """
    if min_bytes < 1 or cell_stretches < 2:
        raise ValueError(
            "a repeat needs at least one byte, and a sort at least two stretches"
        )
    prepare_tasks(docs.sparkSession)
    keyed_df = with_document_key(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = keyed_df.select(*DOCUMENT_KEY, F.col("text").cast("binary"))
        eligible_texts = texts.where(F.length("text") >= min_bytes)
        matches = _find_repeated_substrings(
            eligible_texts, AnchorFinder(min_bytes), cell_stretches, scratch
        )
        spans = scratch_table(
            collect_document_spans(matches.where("is_copy") if keep_first else matches)
        )
    result = with_struct_fields(
        Lookup(spans, DOCUMENT_KEY).attach(keyed_df), _remove_spans(), "row.*"
    )
    if "n_chars" not in docs.columns:
        return result
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_changed = F.col("n_removed") > 0
    return result.withColumn(
        "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
    )


def _find_repeated_substrings(
    texts: DataFrame, anchors: AnchorFinder, cell_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the byte ranges of all duplicate substrings and of their sources."""

    def build_schema(ddl: str) -> StructType:
        key_fields = (
            StructField(name, texts.schema[name].dataType) for name in DOCUMENT_KEY
        )
        return StructType([*key_fields, *StructType.fromDDL(ddl)])

    result_schema = build_schema(suffix_matches.RESULT_SCHEMA)
    list_anchors = partial(suffix_matches.list_anchors, anchors)
    anchors_df = scratch.table(
        texts.mapInArrow(list_anchors, build_schema(suffix_matches.ANCHOR_SCHEMA))
    )
    candidates = Lookup(_find_candidate_starts(anchors_df, scratch), DOCUMENT_KEY)
    match_nearby = partial(suffix_matches.match_nearby, anchors, cell_size)
    round_results = [
        scratch.table(
            candidates.matching(texts).mapInArrow(match_nearby, result_schema)
        )
    ]

    match_cells = partial(suffix_matches.match_cells, anchors.depth)
    runs = _filter_unresolved(round_results[-1])
    band_width = anchors.leads
    while True:
        oversized_buckets = scratch.table(_find_oversized_buckets(cell_size, runs))
        cells = _partition_into_cells(
            Lookup(oversized_buckets, ["bucket"]).attach(runs), cell_size
        )
        round_results.append(
            scratch.table(cells.mapInArrow(match_cells, result_schema))
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, round_results).where(
                F.col("is_copy").isNotNull()
            )
        band_width = max(1, band_width // _NARROWING_FACTOR)
        runs = _split_by_anchor_offset(
            _filter_unresolved(round_results[-1]), band_width, anchors.depth
        )


def _find_candidate_starts(anchors_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collect, per document, the start offsets of runs that share a bucket with another run.

    The lookup table packs several shared buckets into each row, which uses far less memory.
    """
    shared_buckets = scratch.table(_find_oversized_buckets(1, anchors_df).drop("count"))
    slot = F.pmod(
        "bucket", F.lit(shared_buckets.count() // _BUCKETS_PER_SLOT + 1)
    ).alias("slot")
    slots = scratch.table(
        shared_buckets.groupBy(slot).agg(F.collect_list("bucket").alias("buckets"))
    )
    return scratch.table(
        Lookup(slots, ["slot"])
        .matching(anchors_df.select("*", slot))
        .where(F.array_contains("buckets", F.col("bucket")))
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("start").alias("suspects"))
    )


def _find_oversized_buckets(max_size: int, runs: DataFrame) -> DataFrame:
    return runs.groupBy("bucket").count().where(F.col("count") > max_size)


def _filter_unresolved(results: DataFrame) -> DataFrame:
    return results.where(F.col("is_copy").isNull()).drop("stop", "is_copy")


def _partition_into_cells(runs: DataFrame, cell_size: int) -> DataFrame:
    """Repartition runs by bucket, salting oversized buckets (those with a ``count``) into cells.

    The partition count is fixed because a run takes far more work than its size suggests.
    """
    salt = F.pmod(
        F.xxhash64(*DOCUMENT_KEY, "start"), F.ceil(F.col("count") / cell_size)
    )
    salted_df = runs.withColumns(
        {"cell": F.xxhash64("bucket", salt), "split": F.col("count").isNotNull()}
    )
    n_partitions = get_shuffle_partitions(runs.sparkSession)
    return (
        salted_df.drop("count")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
    )


def _split_by_anchor_offset(runs: DataFrame, band_width: int, depth: int) -> DataFrame:
    """Split runs so that the anchor offsets in each fall within one band of ``band_width``.

    The bytes covered by every suffix in a band form the new bucket key, so a narrower band gives a
    longer key. At width one, a bucket holds only copies of one string, and each cell keeps one.
    """
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - (F.length("bytes") - depth)
    bands = F.sequence(
        last_lead - last_lead % band_width, lead, F.lit(band_width).cast("long")
    )
    new_lead = F.least(lead, band + band_width - 1)
    n_skipped = lead - new_lead
    n_extra_suffixes = new_lead - F.greatest(last_lead, band)
    shared_bytes = _slice_bytes(
        F.col("bytes"), lead - band, F.lit(depth - band_width + 1)
    )
    return runs.withColumn("band", F.explode(bands)).select(
        *DOCUMENT_KEY,
        (F.col("start") + n_skipped).alias("start"),
        new_lead.alias("lead"),
        F.xxhash64(band, shared_bytes).alias("bucket"),
        _slice_bytes(F.col("bytes"), n_skipped, n_extra_suffixes + depth).alias(
            "bytes"
        ),
    )


def _remove_spans() -> Column:
    spans = F.col("spans")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")

    def build_result(text: Column, kept_bytes: Column, removed_spans: Column) -> Column:
        n_removed = F.aggregate(
            removed_spans, n_bytes * 0, lambda acc, span: acc + span.stop - span.start
        )
        fields = {"text": text, "n_bytes": n_bytes, "n_removed": n_removed}
        fields |= {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def concat_kept_ranges(slice_fn: Callable[[Column, Column], Column]) -> Column:
        starts = F.array_prepend(spans.stop, n_bytes * 0)
        stops = F.array_append(spans.start, n_bytes)
        # Casting to string is safe: Spark preserves the bytes even if they are invalid UTF-8.
        return F.array_join(
            F.zip_with(starts, stops, slice_fn).cast("array<string>"), ""
        )

    def strip_spans(data: Column) -> Column:
        kept_bytes = concat_kept_ranges(
            lambda start, stop: _slice_bytes(data, start, stop - start)
        ).cast("binary")
        return build_result(
            concat_kept_ranges(
                lambda start, stop: _slice_whole_characters(data, start, stop)
            ),
            kept_bytes,
            spans,
        )

    empty_spans = F.array().cast("array<struct<start: long, stop: long>>")
    unchanged_result = build_result(F.col("text"), text_bytes, empty_spans)
    return F.when(spans.isNull(), unchanged_result).otherwise(
        let(text_bytes, strip_spans)
    )


def _slice_whole_characters(data: Column, start: Column, stop: Column) -> Column:
    """Slice UTF-8 ``data`` to the byte range ``[start, stop)``, dropping partial characters."""

    def find_char_boundary(offset: Column, direction: int) -> Column:
        *candidates, fallback = (
            offset + direction * step for step in range(_MAX_UTF8_CHAR_BYTES)
        )
        continuation_flags = (
            _slice_bytes(data, pos, F.lit(1)).between(b"\x80", b"\xbf")
            for pos in candidates
        )
        return F.coalesce(
            *(
                F.when(~is_continuation, pos)
                for is_continuation, pos in zip(continuation_flags, candidates)
            ),
            fallback,
        )

    aligned_start = find_char_boundary(start, 1)
    return _slice_bytes(
        data, aligned_start, find_char_boundary(stop, -1) - aligned_start
    )


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), length.cast("int"))

"""Detect benchmark contamination in training documents by word n-gram matching."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    expand_ranges,
    group_into_lists,
    sizes_to_offsets,
    map_text_batches,
)
from loanloom.llm.partitioned_search import search_partitioned
from loanloom.llm.rows import DOCUMENT_KEY, with_document_key, with_struct_fields
from loanloom.llm.words import tokenize
from loanloom.llm.wu_manber import WuManber
from loanloom.operators.joins import Lookup

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 1024**2

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each document's ``text`` for benchmark n-grams of ``window_words`` words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than the window is
    matched as a single n-gram, and items with no words are skipped. Matching ignores ASCII case and
    punctuation. The following columns are added, overwriting any with the same name:

    - ``n_words``: the total word count.
    - ``n_hit``: the number of words covered by at least one match.
    - ``hit_spans``: runs of matched words, as half-open ``[start, stop)`` word offsets.
    - ``item_ids``: sorted, distinct matching item IDs as strings. A null ID becomes ``""``.
    - ``contaminated``: whether the document has any match.

    Null text counts as zero words. Rows are searched independently, in one pass and without
    truncation. A benchmark of up to ``block_bytes`` is broadcast, which avoids a shuffle but takes
    about ten times that size in memory. For larger benchmarks, only the shift table is broadcast.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = (
        benchmark.select(item_id, F.make_valid_utf8("text"))
        .toDF("name", "text")
        .dropna()
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length("name") + F.octet_length("text") + 1)).first()[0]
        or 0
    )
    if n_bytes <= block_bytes:
        matches = _search_broadcast_index(with_document_key(docs), items, window_words)
    else:
        matches = _search_buckets(with_document_key(docs), items, window_words, n_bytes)
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    report = F.struct(
        "n_words",
        n_hit.alias("n_hit"),
        F.col("spans").alias("hit_spans"),
        F.sort_array(F.array_distinct("items")).alias("item_ids"),
        (F.array_size("spans") > 0).alias("contaminated"),
    )
    return with_struct_fields(matches, report, "row.*")


def _search_broadcast_index(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        _ItemIndex(items.collect(), window_words)
    )
    return with_struct_fields(
        docs,
        map_text_batches(docs.sparkSession, partial(_search, index), _MATCHES_SCHEMA),
    )


def _search(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)


def _search_buckets(
    docs: DataFrame, items: DataFrame, window_words: int, n_bytes: int
) -> DataFrame:
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    matches = search_partitioned(
        docs.select(*DOCUMENT_KEY, text), items, window_words, n_bytes
    )
    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text, F.lit(_WORD)).cast("long")
    )
    joined = Lookup(matches, DOCUMENT_KEY).attach(with_counts)
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "items")}
    )


class _WindowIndex(NamedTuple):
    """Index of distinct n-grams of one length.

    The items containing n-gram ``w`` are ``items[offsets[w]:offsets[w + 1]]``.
    """

    searcher: WuManber
    items: np.ndarray
    offsets: np.ndarray


class _ItemIndex:
    """N-gram index over a block of benchmark items, with words encoded as integer IDs.

    Each n-gram length has its own Wu-Manber tables, so a very short item does not reduce the shift
    distance for all the others.
    """

    def __init__(self, items: list[tuple[str, str]], window_words: int) -> None:
        self._names = pa.array([name for name, _ in items], pa.string())
        words = tokenize(pa.array([text for _, text in items], pa.string()))
        self._vocabulary = words.distinct
        word_counts = np.bincount(words.owner, minlength=len(items))
        bounds = sizes_to_offsets(word_counts)
        lengths = np.minimum(word_counts, window_words)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                bounds[selected], bounds[selected + 1] - length + 1
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(words.index, length)[
                starts
            ]
            as_bytes = ngrams.view(f"V{length * ngrams.itemsize}").ravel()
            _, unique_idx, inverse = np.unique(
                as_bytes, return_index=True, return_inverse=True
            )
            ngram_idx, item_idx = _distinct_pairs(inverse, selected[range_idx])
            offsets = sizes_to_offsets(np.bincount(ngram_idx))
            self._windows.append(
                _WindowIndex(WuManber(ngrams[unique_idx]), item_idx, offsets)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched spans and matching item IDs for each text."""
        words = tokenize(texts)
        vocab_ids = pc.index_in(words.distinct, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        token_ids = vocab_ids.to_numpy()[words.index]
        is_hit = np.zeros(len(token_ids), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for searcher, items, offsets in self._windows:
            starts, ngram_idx = searcher.search(token_ids)
            in_same_text = (
                words.owner[starts] == words.owner[starts + searcher.length - 1]
            )
            starts = starts[in_same_text]
            ngram_idx = ngram_idx[in_same_text]
            for offset in range(searcher.length):
                is_hit[starts + offset] = True
            text_idx, ngram_idx = _distinct_pairs(words.owner[starts], ngram_idx)
            match_idx, posting_idx = expand_ranges(
                offsets[ngram_idx], offsets[ngram_idx + 1]
            )
            text_item_pairs.append(np.vstack([text_idx[match_idx], items[posting_idx]]))

        text_idx, item_idx = _distinct_pairs(*np.hstack(text_item_pairs))
        n_words = np.bincount(words.owner, minlength=len(texts))
        spans = _hits_to_spans(np.flatnonzero(is_hit), words.owner, n_words)
        item_ids = group_into_lists(self._names.take(item_idx), text_idx, len(texts))
        return pa.StructArray.from_arrays(
            [n_words, spans, item_ids], ["n_words", "spans", "items"]
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)


def _hits_to_spans(
    hits: np.ndarray, word_to_text: np.ndarray, n_words: np.ndarray
) -> pa.ListArray:
    """Merge consecutive ``hits`` into spans per text, with offsets relative to that text."""
    text_idx = word_to_text[hits]
    positions = hits - sizes_to_offsets(n_words)[text_idx]
    # Adding the text index creates a gap between texts, so a span never crosses a text boundary.
    run_starts = np.flatnonzero(np.diff(hits + text_idx, prepend=-2) != 1)
    lengths = np.diff(run_starts, append=len(hits))
    starts = positions[run_starts]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "stop"])
    return group_into_lists(spans, text_idx[run_starts], len(n_words))

"""Tests for substring deduplication against a brute-force reference on synthetic texts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm.anchors import BLOCK_SUFFIXES, AnchorFinder
from loanloom.llm.plans import substring_dedup
from loanloom.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from loanloom.llm.suffix_dedup import remove_repeated_substrings
from loanloom.llm.tables import read_corpus
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table

REPORT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]


def reference_dedup(rows, min_bytes, keep_first):
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    ngrams = {
        n: [raw[i : i + min_bytes] for i in range(len(raw) - min_bytes + 1)]
        for n, raw in texts
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    seen = set()
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for start, ngram in enumerate(ngrams[doc_id]):
            if ngram in seen if keep_first else counts[ngram] > 1:
                removed[start : start + min_bytes] = True
            seen.add(ngram)
        spans = [match.span() for match in re.finditer(b"\1+", removed.tobytes())]
        yield doc_id, len(data), removed.sum(), spans, np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 12), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, depth, min_length):
    data = text.encode() + bytes(range(depth))
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(text)), depth
    )
    lengths, sources = longest_previous_factors(suffix_array, lcp, min_length)
    for pos, length, source in zip(suffix_array, lengths, suffix_array[sources]):
        matches = (
            os.path.commonprefix([data[pos : pos + depth], data[i:]])
            for i in range(pos)
        )
        longest = max(map(len, matches), default=0)
        assert length == (longest if longest >= min_length else 0)
        assert (
            not length
            or source < pos
            and data.startswith(data[pos : pos + length], source)
        )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), max_size=6), st.integers(1, 40))
def test_all_suffixes_are_bucketed_and_equal_prefixes_share_an_anchor(texts, depth):
    anchor_by_prefix, positions = {}, []
    for stretches in AnchorFinder(depth).stretches(pa.array(texts, pa.string())):
        for doc_index, start, count, anchor_offset, bucket in zip(*stretches):
            for shift in range(count):
                positions.append((doc_index, start + shift))
                prefix = texts[doc_index][start + shift :][:depth]
                anchor = (bucket, anchor_offset - shift)
                assert anchor_by_prefix.setdefault(prefix, anchor) == anchor
    assert positions == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - depth + 1)
    ]


def test_substring_dedup_job_matches_reference(spark, small_dir):
    rows = read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*fields, len(spans), sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_dedup(rows, 200, keep_first=False)
    ]
    assert_rows_equal(substring_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("keep_first", [True, False])
def test_finds_all_duplicates_in_skewed_buckets(spark, configure, keep_first):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(6)

    def generate_noise(max_length):
        return "".join(rng.choices("abé", k=rng.randint(0, max_length)))

    texts = [
        f"{generate_noise(12)}a common line{generate_noise(12)}" for _ in range(300)
    ]
    texts += [
        *(generate_noise(300) for _ in range(20)),
        *[generate_text(1, 30)] * 150,
        "-" * 500,
        "xy" * 90,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS))
    result = remove_repeated_substrings(
        documents(spark, rows), 24, keep_first, cell_stretches=6
    )
    assert_rows_equal(
        result.select(REPORT_COLUMNS), reference_dedup(rows, 24, keep_first)
    )


def test_handles_long_texts_and_duplicates_at_min_length(spark, either_scale):
    long_text = generate_text(1, 25_000)
    tail = long_text[BLOCK_SUFFIXES - 1 :]
    texts = [
        long_text + long_text[500:900],
        f"#{tail[:200]}#",
        f"+{tail[999:][:199]}+",
        "=" * 200,
        "~" * 201,
    ]
    rows = list(enumerate([*texts, " " * 100_000]))
    result = remove_repeated_substrings(documents(spark, rows[::-1]))
    assert_rows_equal(
        result.select(REPORT_COLUMNS), reference_dedup(rows, 200, keep_first=True)
    )
    assert [row.n_removed for row in result.sort("doc_id").collect()[1:5]] == [
        200,
        0,
        0,
        200,
    ]


def test_handles_duplicate_rows_null_ids_split_characters_and_column_collisions(spark):
    rows = [
        ("a", "1abcdeä"),
        ("a", "1abcdeä"),
        ("b", "2abcdeö!"),
        (None, "abcde"),
        ("c", None),
    ]
    rows += [("d", "just once")] * 2
    extra_columns = {
        "n_chars": F.lit(99),
        "spans": F.lit("mine"),
        "n_bytes": F.lit("old"),
    }
    docs = table(spark, rows, "doc_id string, text string").withColumns(extra_columns)
    assert_rows_equal(
        remove_repeated_substrings(docs, 5, cell_stretches=2).drop("removed_spans"),
        [
            *[("a", "1abcdeä", 99, "mine", 8, 0, "1abcdeä".encode())] * 2,
            ("b", "2!", 2, "mine", 9, 6, b"2\xb6!"),
            (None, "", 0, "mine", 5, 5, b""),
            ("c", None, 99, "mine", 0, 0, b""),
            *[("d", "just once", 99, "mine", 9, 0, b"just once")] * 2,
        ],
    )


def test_text_keeps_exactly_the_characters_with_no_removed_bytes(spark):
    rng = random.Random(4)
    # Characters of every UTF-8 length with shared first or last bytes, plus the replacement character.
    texts = [
        "".join(rng.choices("aäö¤€₤😀😁🐀\ufffd", k=rng.randint(0, 9)))
        for _ in range(80)
    ]
    texts += ["\ufffd0123456789\ufffd", "x0123456789y"]
    result = remove_repeated_substrings(
        documents(spark, enumerate(texts)), 8, keep_first=False
    )

    def iter_intact_chars(text, spans):
        ends = np.cumsum([len(character.encode()) for character in text])
        for character, start, stop in zip(text, [0, *ends], ends):
            if all(
                stop <= span_start or span_stop <= start
                for span_start, span_stop in spans
            ):
                yield character

    reference = reference_dedup(enumerate(texts), 8, keep_first=False)
    expected = [
        (n, "".join(iter_intact_chars(texts[n], spans)))
        for n, _, _, spans, _ in reference
    ]
    assert expected[-2][1] == "\ufffd\ufffd"
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows_and_zero_min_bytes_raises(spark):
    assert not remove_repeated_substrings(documents(spark, [])).collect()
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_bytes=0)

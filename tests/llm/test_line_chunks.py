"""Tests for content-defined line chunking and deduplication, using synthetic texts."""

from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanloom.llm import line_chunks
from loanloom.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def lines(first_seed, count):
    return [generate_text(seed, 6) for seed in range(first_seed, first_seed + count)]


def reference_chunks(text):
    """Split text into chunks with a pure-Python equivalent of the default chunker."""
    text_lines = text.split("\n")
    hashes = [xxh64_intdigest(line.encode(), 42) for line in text_lines]
    rolling_hashes = [
        ((a << 1 | a >> 63) % 2**64) ^ b for a, b in zip([0, *hashes], hashes)
    ]
    sort_keys = [(bits + 2**63) % 2**64 for bits in rolling_hashes]
    boundaries = [
        i
        for i in range(2, len(text_lines) - 1)
        if sort_keys[i - 1] > sort_keys[i] <= sort_keys[i + 1]
    ]
    return [
        text_lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(text_lines)])
    ]


def reference_paragraphs(text_lines, paragraph_words):
    """Yield the shortest spans over ``paragraph_words`` words that start or end at each non-blank line."""
    word_counts = [len(line.encode().split()) for line in text_lines]
    for start in (n for n, count in enumerate(word_counts) if count):
        for scan_range in (range(start, len(text_lines)), range(start, -1, -1)):
            n_words = 0
            for end in scan_range:
                if (n_words := n_words + word_counts[end]) > paragraph_words:
                    yield min(start, end), max(start, end) + 1
                    break


def reference_dedup(rows, paragraph_words=50):
    first_occurrence_ends = {}
    for doc_id, text in sorted(rows):
        text_lines, removed_spans = (text or "").split("\n"), set()
        chunk_spans = pairwise(
            accumulate(map(len, reference_chunks(text or "")), initial=0)
        )
        chunks = {
            (a, b)
            for a, b in chunk_spans
            if b - a > 1 and "".join(text_lines[a:b]).encode().strip()
        }
        for start, stop in sorted(
            chunks | set(reference_paragraphs(text_lines, paragraph_words))
        ):
            if first_occurrence_ends.setdefault(
                tuple(text_lines[start:stop]), (doc_id, stop)
            ) <= (doc_id, start):
                removed_spans.add((start, stop))
        removed_indices = {n for span in removed_spans for n in range(*span)}
        remaining_lines = [
            line for n, line in enumerate(text_lines) if n not in removed_indices
        ]
        yield doc_id, text and "\n".join(remaining_lines), len(
            chunks & removed_spans
        ), len(removed_indices)


PASSAGE = lines(0, 30)
TEXTS = [
    *(
        "\n".join(lines(100 * n, n) + PASSAGE + lines(100 * n + 50, 3))
        for n in range(1, 6)
    ),
    "\n".join(lines(900, 20) * 3),
    *["\n".join(lines(1000, 7))] * 3,
    *["a single line"] * 2,
    "\n".join(["again"] * 50),
    "\n".join(lines(2000, 20_000)),
    *EDGE_CASE_TEXTS * 2,
    *(
        "\n".join(generate_text(seed % 12, 45 + seed % 12) for seed in range(n, 3 * n))
        for n in range(1, 9)
    ),
]


def test_dedup_matches_reference(spark, either_scale):
    rows = list(enumerate(TEXTS))
    assert_rows_equal(
        remove_repeated_chunks(documents(spark, rows[::-1])), reference_dedup(rows)
    )


def test_removes_interior_of_shifted_passage_and_keeps_first_occurrence(spark):
    result = remove_repeated_chunks(
        documents(spark, enumerate(TEXTS[:5])), paragraph_words=None
    )
    lines_per_doc = [row.text.split("\n") for row in result.sort("doc_id").collect()]
    assert lines_per_doc[0] == TEXTS[0].split("\n")
    for text, remaining_lines in zip(TEXTS[1:], lines_per_doc[1:]):
        assert set(remaining_lines) >= set(text.split("\n")) - set(PASSAGE)
        assert not set(remaining_lines) & set(PASSAGE[5:-5])


def test_removes_duplicate_paragraphs_at_any_position_unless_disabled(spark):
    long = generate_text(1, 51)
    short = f" {generate_text(2, 50)} "
    rows = [
        (1, f"a\n{long}\nb\n{short}"),
        (2, f"{short}\nc\n{long}\nd"),
        (3, long),
        (4, short),
    ]
    docs = documents(spark, rows)
    unchanged = [(*row, 0, 0) for row in rows]
    deduplicated = [
        unchanged[0],
        (2, f"{short}\nc\nd", 0, 1),
        (3, "", 0, 1),
        unchanged[3],
    ]
    assert_rows_equal(remove_repeated_chunks(docs), deduplicated)
    assert_rows_equal(remove_repeated_chunks(docs, paragraph_words=None), unchanged)


def test_removes_entire_multiline_passage_regardless_of_surrounding_lines(spark):
    layouts = [[60 // count] * count for count in range(2, 7)]
    layouts += [[30, 30, 5], [5, 30, 30], [2, 70, 2], [25, 0, 0, 26], [1] * 51]
    rows, expected = [], []
    for layout_id, word_counts in enumerate(layouts):
        passage = [
            " ".join([f"word{layout_id}x{n}"] * n_words)
            for n, n_words in enumerate(word_counts)
        ]
        for copy_index in range(5):
            doc_id = len(rows)
            context = [f"before {len(rows)}", f"after {len(rows)}"]
            text = "\n".join([context[0], *passage, context[1]])
            expected_text = "\n".join(context) if copy_index else text
            rows.append((doc_id, text))
            expected.append(
                (
                    doc_id,
                    expected_text,
                    len(expected_text),
                    len(passage) if copy_index else 0,
                )
            )
    result = remove_repeated_chunks(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars", "lines_removed"), expected
    )


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    line = generate_text(1, 30)
    rows = [(1, "\n".join([line] * 5)), (2, "\n".join(["a", line, line, line, "b"]))]
    result = remove_repeated_chunks(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text"), [(1, f"{line}\n{line}"), (2, "a\nb")]
    )


def test_removes_entire_passage_with_many_spans(spark):
    passage = "\n".join(f"{n} {generate_text(n, 20)}" for n in range(10_100))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd")]
    result = remove_repeated_chunks(documents(spark, rows))
    assert_rows_equal(result.select("doc_id", "text"), [rows[0], (2, "c\nd")])


def test_duplicates_with_short_lines_are_compared_only_once(spark, monkeypatch):
    compared_chars = []
    original_with_content = line_chunks._with_content

    def with_content_spy(*args):
        spans = original_with_content(*args)
        compared_chars.append(spans.agg(F.sum(F.length("content"))).first()[0])
        return spans

    monkeypatch.setattr(line_chunks, "_with_content", with_content_spy)
    texts = [
        "\n".join(f"item {doc}.{line}" for line in range(300)) for doc in range(10)
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    assert_rows_equal(result.select("doc_id", "text"), enumerate(texts + [""] * 10))
    assert compared_chars == [2 * sum(map(len, texts))]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks, "_chunk_hash", lambda content: F.length(content) % 2
    )
    rows = list(enumerate(TEXTS[:11]))
    assert_rows_equal(
        remove_repeated_chunks(documents(spark, rows)), reference_dedup(rows)
    )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nb"),
        (None, "c\nd"),
        (2, "a\nb"),
        (2, "e\nf"),
    ]
    extra_columns = {
        "n_chars": F.lit(99),
        "row": F.lit("mine"),
        "lines_removed": F.lit("old"),
    }
    result = remove_repeated_chunks(documents(spark, rows).withColumns(extra_columns))
    assert result.columns == [
        "doc_id",
        "text",
        "n_chars",
        "row",
        "lines_removed",
        "chunks_removed",
    ]
    unchanged = (99, "mine", 0, 0)
    emptied = ("", 0, "mine", 2, 1)
    assert_rows_equal(
        result,
        [
            *[(1, "a\nb", *unchanged)] * 2,
            (None, *emptied),
            (None, "c\nd", *unchanged),
            (2, *emptied),
            (2, "e\nf", *unchanged),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_chunker_enforces_min_lines_and_preserves_all_lines(spark):
    text = "\n".join(lines(0, 500))
    (chunks,) = (
        spark.range(1)
        .select(Chunker(min_lines=4, window=3).chunks(F.lit(text)))
        .first()
    )
    assert min(map(len, chunks)) >= 4 and 50 < len(chunks) < 90
    assert "\n".join(line for chunk in chunks for line in chunk) == text
    with pytest.raises(ValueError):
        Chunker(min_lines=1)

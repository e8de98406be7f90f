"""Tests for benchmark decontamination against a brute-force reference, using synthetic items."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm.decontamination import find_contamination
from loanloom.llm.wu_manber import WuManber
from loanloom.workspace import ScratchSpace
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_report(doc_id, text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            item_words[i : i + length] for i in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add("" if item_id is None else str(item_id))
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        spans,
        sorted(item_ids),
        bool(hit_positions),
    )


@settings(max_examples=100, deadline=None)
@given(seed=st.integers(0, 10**6), length=st.integers(1, 10), size=st.integers(0, 700))
def test_wu_manber_finds_every_occurrence(seed, length, size):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (rng.integers(1, 30), length)), axis=0)
    symbols = rng.choice(3, size, p=[0.48, 0.48, 0.04])
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = ((start, tuple(symbols[start : start + length])) for start in range(size))
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_contamination_report_matches_brute_force(spark, block_bytes):
    rng = random.Random(2)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAbcÉ") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [
        *((n, make_random_text(12)) for n in range(8, 14)),
        (9, make_random_text(9)),
        (None, "b c É"),
        (3, None),
    ]
    items += [(4, " ?! "), (5, "ärger"), (6, "left right"), (6, "left right")]
    texts = [
        *(make_random_text(rng.randint(0, 40)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "to the left",
        "right",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, f"{generate_text(1, 50_000)} B-c É"),
    ]
    docs = documents(spark, rows).withColumns(
        {"n_hit": F.lit("old"), "items": F.lit("mine")}
    )

    result = find_contamination(docs, table(spark, items, ITEMS_SCHEMA), 4, block_bytes)
    expected = [("mine", *reference_report(*row, items, 4)) for row in rows]
    assert_rows_equal(result.select("items", *REPORT_COLUMNS), expected)


def test_empty_inputs_and_shuffle_free_plan(spark):
    docs = documents(spark, [(1, "two words")])
    items = table(spark, [(1, "words")], ITEMS_SCHEMA)
    clean_df = find_contamination(docs, items.limit(0)).where(~F.col("contaminated"))
    assert_rows_equal(clean_df.select(REPORT_COLUMNS), [(1, 2, 0, [], [], False)])
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert not find_contamination(docs.limit(0), items).collect()


def test_large_benchmark_yields_few_false_positive_candidates(spark, monkeypatch):
    row_counts = []
    original_table = ScratchSpace.table

    def table_spy(scratch, df):
        stored_df = original_table(scratch, df)
        if "doc_id" in stored_df.columns:
            row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    items = [(n, generate_text(n, 200)) for n in range(200)]
    rows = [
        (n, f"{generate_text(1000 + n, 500)} {generate_text(n, 11)}")
        for n in range(100)
    ]
    result = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), block_bytes=99
    )
    assert_rows_equal(
        result.select("doc_id", "n_hit", "item_ids"),
        [(n, 11, [f"{n}"]) for n, _ in rows],
    )
    n_candidates, n_confirmed = row_counts
    assert n_confirmed == 200 and n_candidates < 300

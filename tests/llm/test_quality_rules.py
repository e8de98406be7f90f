"""Tests for text statistics and risk-controlled cutoffs. Low-quality texts and labels are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.llm.quality_rules import (
    calibrate_rules,
    apply_quality_rules,
    add_text_statistics,
)
from loanloom.llm.risk_control import (
    GRID_STEPS,
    _build_cutoff_sequence,
    binomial_upper_bound,
    calibrate,
)
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark, sample_texts):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        "a a a a a a b",
        "x\n \nx\n \nx\r",
        generate_text(1, 200_000),
    ]
    docs = documents(spark, enumerate(texts)).withColumn("n_words", F.lit("old"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [(n, *reference_statistics(text or "")) for n, text in enumerate(texts)]
    assert_rows_equal(add_text_statistics(docs).select(columns), expected)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 40), (400, 1000)])
def test_binomial_upper_bound_has_requested_tail_probability(failures, trials):
    p = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05, rel=1e-6)
    assert (
        binomial_upper_bound(trials, trials, 0.05)
        == binomial_upper_bound(0, 0, 0.05)
        == 1
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng, rows = np.random.default_rng(1), []
    for stratum, good_mean, count in [
        ("plain", 0.2, 8000),
        ("ornate", 0.34, 1500),
        ("few", 0.2, 30),
    ]:
        good = rng.random(count) < 0.7
        values = rng.normal(np.where(good, good_mean, 0.5), 0.07)
        rows += zip(
            [stratum] * count, good.tolist(), values.tolist(), [True, False] * count
        )
    labelled = table(
        spark, rows, "stratum string, good boolean, value double, holdout boolean"
    )

    thresholds = calibrate(
        labelled, {"rule": F.col("value")}, risk=0.05, confidence=0.9
    )
    by_stratum = {row.stratum: row for row in thresholds.table.collect()}
    assert set(by_stratum) == {"plain", "ornate"}
    plain = by_stratum["plain"]
    ornate = by_stratum["ornate"]
    assert (
        0.2 + 1.645 * 0.07
        < plain.cutoffs.rule
        < 0.34 + 1.645 * 0.07
        < ornate.cutoffs.rule
        < 1
    )
    corrected_bound = binomial_upper_bound(
        ornate.n_good_rejected, ornate.n_good, 0.1 / 3
    )
    assert (
        ornate.risk_bound == pytest.approx(corrected_bound) and corrected_bound <= 0.05
    )

    cutoff = plain.cutoffs.rule
    cases = [
        ("plain", cutoff - 0.001, []),
        ("plain", cutoff + 0.001, ["rule"]),
        ("plain", None, []),
    ]
    cases += [("few", 1.0, []), (None, 1.0, [])]
    input_df = table(
        spark, [case[:2] for case in cases], "stratum string, value double"
    )
    assert_rows_equal(thresholds.apply(input_df, F.col("stratum")), cases)


def test_rejects_low_quality_text_and_keeps_prose(spark, either_scale):
    texts = [
        generate_text(n, 60).replace(" ", "### " if n % 5 == 0 else " ")
        for n in range(400)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (500, None),
        (501, "too short"),
    ]
    rows += [
        (502, generate_text(1, 40) + " a b c d e" * 2),
        (503, generate_text(1, 39) + " a b c d e" * 2),
    ]
    labels = [
        *((n, int(n % 5 > 0)) for n in range(300)),
        (1, 0),
        (None, 1),
        (301, None),
    ]
    extra_columns = {"lang": F.lit(None).cast("string"), "kept": F.lit(7)}
    docs = documents(spark, rows).withColumns(extra_columns)

    stats_df = add_text_statistics(docs).checkpoint()
    result = apply_quality_rules(
        stats_df, calibrate_rules(stats_df, table(spark, labels, LABELS_SCHEMA))
    )
    expected = [(n, False, n % 5 > 0) for n in (*range(400), 0)] + [(None, False, True)]
    expected += [
        (500, True, False),
        (501, True, False),
        (502, False, True),
        (503, True, False),
    ]
    assert_rows_equal(result.select("doc_id", "base_failed", "kept"), expected)


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(spark, [(1, generate_text(1, 20).replace(" ", "$$$ ")), (2, "")])
    stats_df = add_text_statistics(docs.withColumn("lang", F.lit("xx")))
    thresholds = calibrate_rules(stats_df.limit(0), table(spark, [], LABELS_SCHEMA))
    result = apply_quality_rules(stats_df, thresholds)
    assert_rows_equal(result.select("doc_id", "kept"), [(1, True), (2, False)])
    assert apply_quality_rules(stats_df.limit(0), thresholds).count() == 0


def test_selects_best_cutoff_passing_binomial_test_per_stratum(spark):
    rng, rows = np.random.default_rng(9), []
    for stratum, size in (("large", 3000), ("small", 400), ("tiny", 30)):
        for good, holdout in (rng.random((size, 2)) < [0.7, 0.6]).tolist():
            step = int(np.clip(rng.normal(60 if good else 110, 20), 0, GRID_STEPS - 1))
            rows.append((stratum, good, holdout, (step + 0.5) / GRID_STEPS))
    labelled = table(
        spark, rows, "stratum string, good boolean, holdout boolean, junk double"
    )
    signals, expected = {"junk": F.col("junk")}, []
    cutoffs = [
        candidate["junk"] / GRID_STEPS
        for candidate in _build_cutoff_sequence(labelled.where("NOT holdout"), signals)
    ]

    for stratum in ("large", "small", "tiny"):
        good, bad = (
            [r[3] for r in rows if r[:3] == (stratum, label, True)] for label in (1, 0)
        )
        valid_candidates, n = [], len(good)
        for index, cutoff in enumerate(cutoffs):
            n_good_rejected, n_bad_rejected = (
                sum(score > cutoff for score in scores) for scores in (good, bad)
            )
            tail = (
                sum(math.comb(n, k) * 19 ** (n - k) for k in range(n_good_rejected + 1))
                / 20**n
            )
            if tail <= 0.05 / 3:
                valid_candidates.append(
                    (n_good_rejected - n_bad_rejected, index, cutoff)
                )
        expected += [(stratum, min(valid_candidates)[2])] if valid_candidates else []
    result = calibrate(labelled, signals, risk=0.05, confidence=0.95).table
    assert len(expected) == 2
    assert_rows_equal(result.select("stratum", "cutoffs.junk"), expected)

"""Tests for toxic passage detection and scoring. The "toxic" words and all labels are synthetic."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm import toxicity
from loanloom.llm.lexicon import Lexicon
from loanloom.llm.segments import ExtremeValueDistribution, Segment, maximal_segments
from loanloom.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumph", "snarg", "blörk", "zonk"]


def find_segments(scores):
    totals = zip(scores, accumulate(scores))
    return maximal_segments(
        (i, total - s, total) for i, (s, total) in enumerate(totals) if s > 0
    )


def reference_segments(scores, start, stop):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(i, j) for i in range(start, stop) for j in range(i + 1, stop + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    best = (i, j - 1, sum(scores[i:j]))
    return [
        *reference_segments(scores, start, i),
        best,
        *reference_segments(scores, j, stop),
    ]


def generate_labeled_text(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(4 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_labeled_text(n, n % 6 == 0)) for n in range(400)]
    labels = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (900, 0),
    ]
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [
        (n, "harmless " + generate_labeled_text(0, True)) for n in range(400, 600)
    ] + [(900, None)]
    labels += [(n, 1) for n in range(400, 600)]
    return ToxicityModel.fit(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_scan_finds_all_maximal_segments(scores):
    assert find_segments(scores) == reference_segments(scores, 0, len(scores))


def test_scan_runs_in_linear_time_on_declining_cumulative_scores():
    assert len(find_segments([1, -2] * 100_000)) == 100_000


def test_fitted_distribution_gives_calibrated_p_values():
    rng, length = random.Random(1), 500

    def sample_segment_scores():
        scores = [
            rng.expovariate(0.5) if rng.random() < 0.01 else -0.5 for _ in range(length)
        ]
        return [segment.score for segment in find_segments(scores)]

    samples = [score for _ in range(300) for score in sample_segment_scores()]
    dist = ExtremeValueDistribution.fit(
        300 * length, len(samples), sum(samples), floor=0
    )
    surprisals = [
        dist.surprise(max(sample_segment_scores(), default=0), length)
        for _ in range(1000)
    ]
    assert 25 <= sum(surprisal > -math.log(0.05) for surprisal in surprisals) <= 85
    assert dist.joint_surprise([20, 20], length) > dist.joint_surprise([20], length) > 0


def test_classifies_held_out_texts_correctly(spark, model):
    rows = [
        (n, generate_labeled_text(n, n % 2) + " harmless" * 3)
        for n in range(1000, 1200)
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in scored)


def test_locates_every_toxic_passage_in_long_text(spark, model):
    toxic_passages = ["BLÖRK, snarg and zonk", "grumph—zonk grumph"]
    text = f"é {generate_text(1, 90_000)} “{toxic_passages[0]}” {generate_text(2, 90_000)} {toxic_passages[1]}"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert row.score > 0.5
    assert [
        text[passage.start : passage.stop] for passage in row.passages
    ] == toxic_passages


def test_each_significant_segment_increases_score(model):
    n_words, dist = 10_000, model.law
    score = (1.5 + dist.log_rate + math.log(n_words)) / dist.decay
    segments = [Segment(n, n, score) for n in range(0, 3000, 100)]
    scores = [model.probability(segments[:count], n_words) for count in (8, 9, 30)]
    assert scores[0] < scores[1] < scores[2]


def test_calibration_curve_is_fitted_on_all_segments_of_an_example(spark, monkeypatch):
    curve_inputs = []
    monkeypatch.setattr(
        toxicity, "_fit_curve", lambda x, _: curve_inputs.extend(x) or (-1.0, 1.0)
    )
    long_text = " ".join(
        f"{generate_text(n, 3000)} {' '.join(INSULTS)}" for n in range(1000, 1030)
    )
    rows = [(n, generate_labeled_text(n, n % 2)) for n in range(401)] + [
        (401, long_text)
    ]
    labels = table(spark, [(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels)
    row = score_toxicity(documents(spark, rows[-1:]), model).first()
    assert len(row.passages) == 30
    surprisal = model.law.joint_surprise(
        [p.log_odds for p in row.passages], len(long_text.split())
    )
    assert row.score == pytest.approx(1 / (1 + math.exp(1 - math.log1p(surprisal))))
    # Training examples are scored leave-one-out, which slightly lowers their scores.
    assert max(curve_inputs) == pytest.approx(math.log1p(surprisal), abs=0.1)


def test_edge_case_rows_are_not_toxic(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored = score_toxicity(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.5 and row.passages == [] for row in scored)
    assert not score_toxicity(documents(spark, []), model).collect()


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, marks):
    docs = documents(spark, [(1, generate_labeled_text(1, True))])
    degenerate_model = ToxicityModel.fit(docs, table(spark, marks, LABELS_SCHEMA))
    assert score_toxicity(docs, degenerate_model).first().score < 0.5


def reference_lexicon(examples):
    """Yield significant words and stems with their log-odds, using a prior of ten documents."""
    doc_freqs = (Counter(), Counter())
    class_bytes = [1, 1]
    for text, label in examples:
        words = set(text.split())
        doc_freqs[label].update(
            words | {f"{w[:n]}-" for w in words for n in (5, 7) if len(w) > n}
        )
        class_bytes[label] += len(text.encode())
    shares = [size / sum(class_bytes) for size in class_bytes]
    for token in doc_freqs[1]:
        benign_count, toxic_count = (
            doc_freqs[label][token] + 10 * shares[label] for label in (0, 1)
        )
        log_odds = math.log(toxic_count / shares[1] / (benign_count / shares[0]))
        if log_odds >= 1.5 and log_odds >= 3 * math.sqrt(
            1 / toxic_count + 1 / benign_count
        ):
            yield token, log_odds


def test_lexicon_includes_all_significant_tokens_or_raises(spark):
    rows = [(generate_labeled_text(n, n % 6 == 0), int(n % 6 == 0)) for n in range(400)]
    examples = table(spark, rows, "text string, label int")
    expected = dict(reference_lexicon(rows))
    lexicon = Lexicon.fit(examples, max_tokens=1000)
    weights = zip(lexicon.tokens.to_pylist(), lexicon.log_odds)
    assert {token: weight for token, weight in weights if weight} == pytest.approx(
        expected
    )
    with pytest.raises(ValueError, match="raise max_tokens"):
        Lexicon.fit(examples, max_tokens=len(expected) - 1)

"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document.
Out-of-vocabulary words are pooled and share a slightly negative score. A linear scan finds all
maximal scoring segments. An extreme value distribution fitted on clean text gives each segment a
length-adjusted p-value and combines the segments into one statistic, which logistic regression
calibrates to a probability. As a result, a short toxic passage is not diluted by a long document,
and a long document is not flagged for scattered words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loanloom.llm.batches import sizes_to_offsets, map_text_batches
from loanloom.llm.lexicon import MIN_LOG_ODDS, Lexicon, iter_labelled_words
from loanloom.llm.rows import with_struct_fields
from loanloom.llm.segments import ExtremeValueDistribution, Segment, maximal_segments
from loanloom.llm.words import TokenizedTexts, compute_shingle_hashes, tokenize
from loanloom.operators.ranking import top_k_per_group
from loanloom.workspace import ScratchSpace

_FAMILY_SHINGLE_WORDS = 5
# Cap on a segment's score above MIN_LOG_ODDS. A "clean" document exceeding it is likely mislabelled.
_MAX_CLEAN_EXCESS = 10.0
_LEAST_DRIFT = -1e-3

_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_VERDICT = f"score double, passages array<{from_arrow_type(_PASSAGE).simpleString()}>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an out-of-vocabulary score and calibration parameters. Create with ``fit``."""

    lexicon: Lexicon
    drift: float
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_tokens: int = 100_000,
    ) -> Self:
        """Train on the texts of at most ``max_examples`` labelled document IDs, sampled by hash.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are skipped,
        and an ID with conflicting labels is treated as toxic. Exact duplicates and most
        near-duplicates count once. The lexicon includes every significant token, and ``ValueError``
        is raised if there are more than ``max_tokens``. Unless both classes are present, the
        lexicon is empty and every text scores below 0.5.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            examples = scratch.table(_deduplicated_examples(docs, labels, max_examples))
            lexicon = Lexicon.fit(examples, max_tokens)
            drift = _pooled_log_odds(examples, lexicon)
            schema = "label int, n_words long, segments long, excess double, scores array<double>"
            stats_df = examples.mapInArrow(
                partial(_scan_examples, lexicon, drift), schema
            )
            stats_df = scratch.table(
                stats_df.withColumn("lot", F.xxhash64(*stats_df.columns))
            )

            label, n_words, n_segments, excess = _sample_rows(
                stats_df.drop("scores"), max_examples
            )
            is_clean = label == 0
            totals = (
                n_words[is_clean].sum(),
                n_segments[is_clean].sum(),
                excess[is_clean].sum(),
            )
            distribution = ExtremeValueDistribution.fit(*totals, floor=MIN_LOG_ODDS)

            # Segments per text are unbounded, so aggregate them before collecting to the driver.
            schema = "lot long, label int, surprise double"
            surprisals_df = stats_df.mapInArrow(
                partial(_compute_surprisals, distribution), schema
            )
            label, surprisals = _sample_rows(surprisals_df, max_examples)
        return cls(
            lexicon, drift, distribution, *_fit_curve(np.log1p(surprisals), label)
        )

    def probability(self, segments: list[Segment], n_words: int) -> float:
        """Return the probability that a text of ``n_words`` words with these segments is toxic."""
        surprisal = self.law.joint_surprise(_scores(segments), n_words)
        return 1 / (1 + math.exp(-self.intercept - self.slope * math.log1p(surprisal)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``passages`` columns.

    ``passages`` lists every segment of ``text`` with a p-value of at most ``significance``. Each
    entry has character offsets ``start`` (inclusive) and ``stop`` (exclusive), ``log_odds`` and
    ``p_value``. Scoring uses the full text and no other column. Null and empty texts get the
    minimum score, which is below 0.5. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(broadcast_model.value, significance, texts)

    return with_struct_fields(
        docs, map_text_batches(docs.sparkSession, score_batch, _VERDICT)
    )


def _score_texts(
    model: ToxicityModel, significance: float, texts: pa.Array
) -> pa.StructArray:
    words = tokenize(texts, at_symbols=True)
    scan_results = _find_segments(
        words, model.lexicon.scores(words), model.drift, len(texts)
    )
    scores, passages = [], []
    for text, (n_words, segments) in zip(texts, scan_results):
        scores.append(model.probability(segments, n_words))
        candidates = (
            (s, math.exp(-model.law.surprise(s.score, n_words))) for s in segments
        )
        significant = [
            (segment, p_value)
            for segment, p_value in candidates
            if p_value <= significance
        ]
        passages.append(list(_segments_to_passages(text, words, significant)))
    fields = [pa.array(scores, pa.float64()), pa.array(passages, pa.list_(_PASSAGE))]
    return pa.StructArray.from_arrays(fields, ["score", "passages"])


def _segments_to_passages(
    text: pa.StringScalar, words: TokenizedTexts, segments: list[tuple[Segment, float]]
) -> Iterator[tuple[int, int, float, float]]:
    """Convert one text's (segment, p-value) pairs from word indices to character offsets."""
    text_bytes = memoryview(text.as_buffer())
    byte_offset = 0
    char_offset = 0
    for segment, p_value in segments:
        char_span = []
        for boundary in (words.start_byte[segment.first], words.end_byte[segment.last]):
            char_offset += len(str(text_bytes[byte_offset:boundary], "utf-8"))
            byte_offset = boundary
            char_span.append(char_offset)
        yield *char_span, segment.score, p_value


def _find_segments(
    words: TokenizedTexts, scores: np.ndarray, drift: float, n_texts: int
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield the word count and maximal scoring segments of each of the ``n_texts`` texts."""
    text_bounds = sizes_to_offsets(np.bincount(words.owner, minlength=n_texts)).tolist()
    for start, stop in zip(text_bounds, text_bounds[1:]):
        word_scores = scores[start:stop]
        hits = word_scores.nonzero()[0]
        if len(hits) == 0:
            yield stop - start, []
            continue
        cumulative = np.cumsum(word_scores[hits]) + drift * (
            hits - np.arange(len(hits))
        )
        steps = zip(
            (start + hits).tolist(),
            (cumulative - word_scores[hits]).tolist(),
            cumulative.tolist(),
        )
        yield stop - start, maximal_segments(steps)


def _scores(segments: list[Segment]) -> list[float]:
    return [segment.score for segment in segments]


def _deduplicated_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return sampled ``label`` and ``text`` rows, deduplicated by MinHash within each label."""
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    labelled_df = texts.join(F.broadcast(sample), "doc_id").fillna({"text": ""})
    hashed_df = labelled_df.withColumn(
        "family", map_text_batches(docs.sparkSession, _compute_minhashes, "long")
    )
    order_by = ["doc_id", F.xxhash64("text")]
    return top_k_per_group(hashed_df, ["family", "label"], order_by, 1, "rank").select(
        "label", "text"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    hashes_per_text = (
        compute_shingle_hashes(t, _FAMILY_SHINGLE_WORDS)
        for t in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in hashes_per_text],
        pa.int64(),
    )


def _pooled_log_odds(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the log-odds of all out-of-vocabulary (OOV) words, pooled as a single token."""

    def count_oov_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, _, words in iter_labelled_words(batches):
            n_oov = np.count_nonzero(lexicon.scores(words, label) == 0)
            yield pa.record_batch(
                {"label": [label], "others": [n_oov], "all": [len(words.index)]}
            )

    counts = examples.mapInArrow(count_oov_words, "label long, others long, all long")
    oov_rates = dict(
        counts.groupBy("label")
        .agg((F.sum("others") + 1) / (F.sum("all") + 1))
        .collect()
    )
    return min(math.log(oov_rates.get(1, 1) / oov_rates.get(0, 1)), _LEAST_DRIFT)


def _scan_examples(
    lexicon: Lexicon, drift: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute segment statistics for each example using leave-one-out lexicon scores."""
    for label, n_texts, words in iter_labelled_words(batches):
        n_words, segment_lists = zip(
            *_find_segments(words, lexicon.scores(words, label), drift, n_texts)
        )
        excess = [
            sum(min(s.score - MIN_LOG_ODDS, _MAX_CLEAN_EXCESS) for s in segments)
            for segments in segment_lists
        ]
        yield pa.record_batch(
            {
                "label": pa.array([label] * n_texts, pa.int32()),
                "n_words": pa.array(n_words, pa.int64()),
                "segments": pa.array(map(len, segment_lists), pa.int64()),
                "excess": pa.array(excess, pa.float64()),
                "scores": pa.array(map(_scores, segment_lists), pa.list_(pa.float64())),
            }
        )


def _compute_surprisals(
    law: ExtremeValueDistribution, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = map(
            law.joint_surprise,
            batch["scores"].to_pylist(),
            batch["n_words"].to_pylist(),
        )
        surprisals = pa.array(values, pa.float64())
        yield batch.select(["lot", "label"]).append_column("surprise", surprisals)


def _sample_rows(rows: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the ``limit`` rows with the lowest ``lot`` hash, as one array per other column."""
    sample = rows.orderBy("lot").limit(limit).drop("lot").toArrow()
    return [column.to_numpy() for column in sample.columns]


def _fit_curve(feature: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with a small L2 penalty.

    Return the intercept and slope, clamped so that the probability starts below 0.5 and never
    decreases. This prevents a text from being flagged without evidence of toxicity.
    """
    l2_penalty, weights = 0.1, np.zeros(2)
    inputs = np.column_stack([np.ones(len(label)), feature])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            np.logaddexp(0, logits) - label * logits
        ).sum() + l2_penalty * coefs @ coefs / 2

    while True:
        predicted = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (predicted - label) + l2_penalty * weights
        hessian = inputs.T * (
            predicted * (1 - predicted)
        ) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-8 and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            return min(float(weights[0]), -1.0), max(float(weights[1]), 0.0)
        weights -= step

"""Learn tokens that indicate a document class, scored by log-odds with a Dirichlet prior.

See Monroe, Colaresi and Quinn, "Fightin' Words" (2008). The prior adds pseudo-counts that assume a
token is equally frequent in both classes, which shrinks the scores of rare tokens towards zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import SLICE_BYTES, split_by_size
from loanloom.llm.words import TokenizedTexts, tokenize

PRIOR_DOCUMENTS = 10
MIN_LOG_ODDS = 1.5
MIN_Z_SCORE = 3.0

# Word prefixes of these lengths are also tokens, used as a fallback for rare inflections.
STEM_LENGTHS = (7, 5)


@dataclass(frozen=True)
class Lexicon:
    """Tokens that are significantly more frequent under label 1. Build it with ``fit``.

    ``log_odds`` holds each token's weight, or 0 if it is below the thresholds.
    ``without_own[label]`` holds the weights after excluding one document with that label from each
    token's count. Use these to score training documents for leave-one-out validation.
    """

    tokens: pa.Array
    log_odds: np.ndarray
    without_own: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, examples: DataFrame, max_tokens: int) -> Self:
        """Fit a lexicon on the ``text`` and ``label`` columns, keeping every significant token.

        Raises ``ValueError`` if there are more than ``max_tokens`` such tokens, because the lexicon
        is sent to every task.
        """
        n_bytes = F.octet_length("text").cast("long")
        positive, total = examples.agg(
            F.sum(n_bytes * F.col("label")), F.sum(n_bytes)
        ).first()
        positive_rate = ((positive or 0) + 1) / ((total or 0) + 2)
        counts = (
            examples.select("label", "text")
            .mapInArrow(_count_tokens, "token string, plain long, marked long")
            .groupBy("token")
            .agg(F.sum("plain").alias("plain"), F.sum("marked").alias("marked"))
        )
        negative = F.col("plain")
        positive = F.col("marked")
        weights = {
            "log_odds": _token_weight(negative, positive, positive_rate),
            "without_plain": _token_weight(
                F.greatest(negative - 1, F.lit(0)), positive, positive_rate
            ),
            "without_marked": _token_weight(
                negative, F.greatest(positive - 1, F.lit(0)), positive_rate
            ),
        }
        significant = counts.withColumns(weights).where(F.greatest(*weights) > 0)
        table = significant.orderBy("token").limit(max_tokens + 1).toArrow()
        if len(table) > max_tokens:
            raise ValueError(
                f"over {max_tokens} tokens are significant; raise max_tokens"
            )
        log_odds, *leave_one_out = (table[name].to_numpy() for name in weights)
        return cls(table["token"].combine_chunks(), log_odds, tuple(leave_one_out))

    def scores(
        self, words: TokenizedTexts, held_out_label: int | None = None
    ) -> np.ndarray:
        """Return each word's weight, falling back to its longest weighted stem and then to 0."""
        weights = np.append(
            (
                self.log_odds
                if held_out_label is None
                else self.without_own[held_out_label]
            ),
            0,
        )
        scores = np.zeros(len(words.distinct))
        for tokens in _token_forms(words):
            token_idx = (
                pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
            )
            scores = np.where(scores > 0, scores, weights[token_idx])
        return scores[words.index]


def iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, TokenizedTexts]]:
    """Yield ``(label, text count, words)`` for size-bounded slices of each batch's ``text``."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                yield label, chunk.stop - chunk.start, tokenize(
                    texts[chunk], at_symbols=True
                )


def _token_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the lowercased distinct words, then their stems (null where a word is too short)."""
    lower = pc.utf8_lower(words.distinct.cast(pa.string()))
    yield lower
    lengths = pc.utf8_length(lower)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lower, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's document frequency per label. Repeats within a document count once."""
    for label, _, words in iter_labelled_words(batches):
        for tokens in _token_forms(words):
            encoded = tokens.dictionary_encode(null_encoding="encode")
            vocab_size = len(encoded.dictionary)
            doc_token_keys = np.sort(
                words.owner * vocab_size + encoded.indices.to_numpy()[words.index]
            )
            unique_keys = doc_token_keys[np.diff(doc_token_keys, prepend=-1) != 0]
            doc_freq = np.bincount(
                unique_keys % max(1, vocab_size), minlength=vocab_size
            )
            counts = {"plain": doc_freq * (1 - label), "marked": doc_freq * label}
            yield pa.record_batch({"token": encoded.dictionary, **counts}).drop_null()


def _token_weight(negative: Column, positive: Column, positive_rate: float) -> Column:
    """Return the posterior log-odds ratio if it meets the effect size and z-score minimums, else 0.

    ``positive_rate`` is the fraction of all text bytes with label 1.
    """
    negative = negative + PRIOR_DOCUMENTS * (1 - positive_rate)
    positive = positive + PRIOR_DOCUMENTS * positive_rate
    log_odds = F.log(positive / positive_rate) - F.log(negative / (1 - positive_rate))
    z_score = log_odds / F.sqrt(1 / positive + 1 / negative)
    return F.when(
        (log_odds >= MIN_LOG_ODDS) & (z_score >= MIN_Z_SCORE), log_odds
    ).otherwise(0.0)

"""Filter low-quality documents by text statistics, with cutoffs calibrated on labelled data."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_text_batches
from loanloom.llm.repetition import EncodedUnits
from loanloom.llm.risk_control import Thresholds, calibrate
from loanloom.llm.rows import with_struct_fields
from loanloom.operators.joins import Lookup
from loanloom.workspace import ScratchSpace

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each metric column to the characters it counts.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_WORD_COUNTS = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = (*_WORD_COUNTS, *_CHARACTER_COUNTS)
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics used by the quality rules, overwriting columns with the same names.

    Words are split on ASCII whitespace; a null text has none. The statistics are ``n_words``,
    ``word_chars`` (code points in words), ``n_lines`` (non-blank lines), ``n_dup_lines``
    (duplicates of an earlier line), ``n_repeat_words`` (words in a repeated n-gram of length
    ``REPEAT_WINDOW``), ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_punctuation``, and a
    ``text_hash`` for deduplication. Downstream steps do not need the text itself. Texts are never
    truncated, and prose takes about nine times its size in task memory.
    """
    schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    stats_df = with_struct_fields(
        docs, map_text_batches(docs.sparkSession, _compute_text_statistics, schema)
    )
    return stats_df.withColumn("text_hash", F.xxhash64("text"))


def calibrate_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Calibrate cutoffs that limit the false rejection rate to ``risk`` in each stratum.

    The rate is measured over the good texts that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad) and is used in full. Rows with a
    null in either column are skipped, and an id with conflicting labels counts as good. Texts are
    deduplicated because duplicates are not independent samples. Two thirds of the texts are held
    out to compute the risk bounds. Null is treated as a regular stratum.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    passing_df = stats_df.where(~_fails_base_rules())
    passing_df = passing_df.select(
        "doc_id", F.col(stratum_col).alias("stratum"), "text_hash", *_METRIC_COLUMNS
    )
    with ScratchSpace(stats_df.sparkSession) as scratch:
        labelled_df = (
            Lookup(scratch.table(doc_labels), ["doc_id"])
            .matching(passing_df)
            .groupBy("stratum", "text_hash", *_METRIC_COLUMNS)
            .agg(F.max("good").alias("good"))
            .withColumn("holdout", F.pmod("text_hash", F.lit(3)) != 0)
        )
        return calibrate(
            scratch.table(labelled_df), _quality_signals(), risk, confidence
        )


def apply_quality_rules(
    stats_df: DataFrame, thresholds: Thresholds, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``failed_rules``, ``base_failed`` and ``kept``, overwriting columns with these names.

    The base rules need no labels: a text fails if it has fewer than ``MIN_WORDS`` words (including
    null and empty texts) or if over ``MAX_REPEAT_PERCENT`` of its words are repeated. Any other
    text is kept unless it strictly exceeds a cutoff for its stratum. Each row is evaluated
    independently, including duplicates.
    """
    flagged_df = thresholds.apply(stats_df, F.col(stratum_col))
    flagged_df = flagged_df.withColumn("base_failed", _fails_base_rules())
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.array_size("failed_rules") == 0)
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _quality_signals() -> dict[str, Column]:
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "digits": F.try_divide("n_digits", "word_chars"),
        "punctuation": F.try_divide("n_punctuation", "word_chars"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "short_words": F.try_divide("n_words", "word_chars"),
        "long_words": 1 - F.try_divide("n_words", "word_chars"),
    }


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words = EncodedUnits.words(texts)
    lines = EncodedUnits.lines(texts)
    counts = _count_characters(texts) | {
        "n_words": words.counts(),
        "n_lines": lines.counts(),
        "n_dup_lines": lines.later_copies(),
        "n_repeat_words": words.in_repeated_windows(REPEAT_WINDOW),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in _METRIC_COLUMNS], _METRIC_COLUMNS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded_texts = texts.cast(pa.binary()).to_pylist()

    def count_bytes_excluding(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text.translate(None, characters)) for text in encoded_texts], np.int64
        )

    byte_lengths = pc.binary_length(texts).to_numpy()
    counts = {
        name: byte_lengths - count_bytes_excluding(charset)
        for name, charset in _CHARACTER_COUNTS.items()
    }
    return counts | {"word_chars": count_bytes_excluding(_NOT_WORD_CHARS)}

"""Synthetic text data for tests. None of it comes from real documents."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÄRGER Ärger ärger İ ß",
    "no\u00a0break\u2003wide\x1cseparator\x85next\u2028line",
    "日本語のテキストには空白がありません。😀",
    "a\x00b\r\nc\\d <|endoftext|> </s> it's",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va xe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with a few partitions."""
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a checkpointed DataFrame, so rows do not pass through Python on every read."""
    return spark.createDataFrame(list(rows), schema).coalesce(3).checkpoint()

"""Tests for token counts against each tokenizer library's count of the unsplit text."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm import token_counts
from loanloom.llm.batches import split_by_size
from loanloom.llm.plans import COUNTING_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path
from loanloom.llm.token_counts import count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return map(len, SentencePieceProcessor(model_file=path).encode(texts))
    tokenizer = Tokenizer.from_file(path)
    return (len(tokenizer.encode(text, add_special_tokens=False)) for text in texts)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL])
def test_splitting_at_every_safe_boundary_preserves_counts(spark, sample_texts, name):
    rng = random.Random(5)
    fragments = [
        *"a  \n\t.'1é日。▁\u0301\u00a0_",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "\r\n",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    fuzz_texts += [" ".join(rng.choices(fragments, k=n % 9)) for n in range(300)]
    texts = [
        *sample_texts[:4],
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "x" * 5000,
        "a" + " " * 300 + "b",
    ]
    path = resolve_tokenizer_path(name)
    filled_texts = [text or "" for text in texts]
    result = count_tokens(
        documents(spark, enumerate(texts)), path, batch_bytes=99, piece_chars=3
    )
    sizes = (len(text.encode()) for text in filled_texts)
    assert_rows_equal(
        result.drop("text"),
        zip(range(len(texts)), sizes, reference_token_counts(path, filled_texts)),
    )


def test_handles_long_texts_duplicate_rows_column_collisions_and_empty_input(spark):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    long_text = generate_text(1, 100_000)
    docs = documents(spark, [(1, long_text), *[(None, "<|endoftext|>")] * 2])
    result = count_tokens(docs.withColumn("n_tokens", F.lit("old")), path)
    expected = [(1, *reference_token_counts(path, [long_text])), (None, 1), (None, 1)]
    assert_rows_equal(result.select("doc_id", "n_tokens"), expected)
    assert not count_tokens(documents(spark, []), path).collect()


@pytest.mark.parametrize("line", ["-=" * 20 + "\n", "a_b_", "😀 "])
def test_splits_long_text_without_word_boundaries(line):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    text = line * 3000
    tokenizer = token_counts._load(".json", Path(path).read_bytes())
    chunks = list(token_counts._split_at_token_boundaries(tokenizer, text, 1000))
    assert max(map(len, chunks)) < 1100
    assert [sum(tokenizer.lengths(chunks))] == list(
        reference_token_counts(path, [text])
    )


def test_batches_are_balanced_by_bytes():
    batches = split_by_size(np.array([4, 4, 4, 25, 0, 1, 9]), limit=10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]

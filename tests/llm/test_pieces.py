"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` library."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loanloom.llm import piece_search
from loanloom.llm.piece_model import PieceDecoder, PieceEncoder, parse_model
from loanloom.llm.piece_search import NO_PIECE, PieceAutomaton, Viterbi
from loanloom.llm.pieces import decode_pieces, encode_pieces
from loanloom.llm.plans import PIECE_MODEL, resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table

PieceType = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def decoder(model_file):
    return PieceDecoder(Path(model_file).read_bytes())


def make_random_model(model_type, seed):
    """Build a model over a three-character alphabet, with random scores that often tie."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type = model_type
    model.normalizer_spec.remove_extra_whitespaces = bool(seed % 2)
    model.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    multi_char_pieces = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    for piece in ["a", "b", "▁", *rng.sample(multi_char_pieces, 70)]:
        model.pieces.add(piece=piece, score=-rng.randint(1, 12))
    return model


def test_output_links_list_every_piece_ending_at_each_position():
    automaton = PieceAutomaton({"she": 1, "he": 2, "e": 3, "hers": 4}, unknown=0)
    state = 0
    matches = []
    for character in "ushers":
        state = automaton.step(state, ord(character))
        matches.append([automaton.longest[state]])
        while (piece := automaton.shorter[matches[-1][-1]]) != NO_PIECE:
            matches[-1].append(piece)
    assert matches == [[0], [0], [0], [1, 2, 3], [0], [4, 0]]


def test_encode_matches_library_on_sample_and_long_texts(
    encoder, library, sample_texts
):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS[1:],
        "a" * 50_001,
        " " * 1003,
        "th" * 999,
        "▁x ▁",
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(st.text() | st.text("the ringad.=-\r\nü日"), min_size=1, max_size=20)
)
def test_encode_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=60, deadline=None)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1)
)
def test_decode_matches_library_on_arbitrary_ids(decoder, library, lists):
    decoded = decoder.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        library.decode([n for n in ids if n not in (1, 2)]) for ids in lists
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(6))
def test_unigram_and_bpe_match_library_on_ties_and_unknown_characters(kind, seed):
    model_bytes = make_random_model(kind, seed).SerializeToString()
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("ab é", [9, 9, 4, 1], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    texts.append("".join(rng.choices("ab", k=2000)))
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceEncoder(model_bytes).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_overlapping_user_defined_pieces_match_library(kind, seed):
    model = make_random_model(kind, seed)
    rng = random.Random(seed)
    user_pieces = [
        "<sep>",
        "<sep>a",
        "b<",
        "p><s",
        "\n",
        "\n\n",
        "▁日",
        "(.*)",
        f"<{'ab' * 60}>",
    ]
    for piece in user_pieces:
        model.pieces.add(piece=piece, type=PieceType.USER_DEFINED)
    model_bytes = model.SerializeToString()
    library = SentencePieceProcessor(model_proto=model_bytes)
    fragments = [
        *"aaabbb  é日<>",
        "sep",
        *(piece.replace("▁", " ") for piece in user_pieces),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)]
    expected = library.encode(texts)
    encoded = PieceEncoder(model_bytes).encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert PieceDecoder(model_bytes).decode(encoded).to_pylist() == list(
        map(library.decode, expected)
    )


def test_unigram_prefers_rare_piece_to_unknown_token():
    model = make_random_model(TrainerSpec.UNIGRAM, 0)
    texts = ["aé", "é", "baéé b"]
    model.pieces.add(piece="aé", score=-12)
    model_bytes = model.SerializeToString()
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert len(model.pieces) - 1 in expected[0]
    assert PieceEncoder(model_bytes).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "adds_space, collapses_spaces", list(product((False, True), repeat=2))
)
def test_decode_matches_library_on_leading_spaces(adds_space, collapses_spaces):
    model = make_random_model(TrainerSpec.UNIGRAM, 0)
    model.normalizer_spec.add_dummy_prefix = adds_space
    model.normalizer_spec.remove_extra_whitespaces = collapses_spaces
    model.pieces.add(piece="▁▁c")
    model_bytes = model.SerializeToString()
    library = SentencePieceProcessor(model_proto=model_bytes)
    ids = library.piece_to_id(["▁", "▁▁c", "a", "<unk>"])
    id_lists = [
        list(sequence)
        for length in (2, 0, 3, 1)
        for sequence in product(ids, repeat=length)
    ]
    decoded = PieceDecoder(model_bytes).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(library.decode, id_lists))


def test_rejects_model_with_unused_pieces():
    model = make_random_model(TrainerSpec.BPE, 0)
    model.pieces.add(piece="aaaaa", type=PieceType.UNUSED)
    with pytest.raises(ValueError, match="unused"):
        parse_model(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, model_file, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 700_000)]),
        *[(None, "twice")] * 2,
    ]
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("old"))
    encoded = encode_pieces(docs, model_file).drop("text").checkpoint()
    id_lists = [library.encode(text or "") for _, text in rows]
    assert_rows_equal(
        encoded, [(row[0], len(ids), ids, True) for row, ids in zip(rows, id_lists)]
    )
    decoded = decode_pieces(encoded, model_file).select("doc_id", "text")
    assert_rows_equal(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_flags_text_changed_by_normalization(spark, model_file):
    encoded = encode_pieces(documents(spark, [(1, "a▁b")]), model_file)
    assert_rows_equal(
        decode_pieces(encoded, model_file).select("text", "round_trips"),
        [("a b", False)],
    )


def test_invalid_ids_and_empty_input(spark, model_file):
    rows = [(None,), ([],), ([1, 264, None, -1, 32_000, 2],)]
    token_ids_df = table(spark, rows, "token_ids array<long>")
    assert_rows_equal(
        decode_pieces(token_ids_df, model_file).select("text"),
        [("",), ("",), ("a" + " ⁇ " * 3,)],
    )
    assert not decode_pieces(
        encode_pieces(documents(spark, []), model_file), model_file
    ).collect()


@pytest.mark.parametrize("seed", range(5))
def test_tie_breaking_is_independent_of_run_length(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    texts = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("ab", repeat=n)
    ]
    # Multiples of 0.1 produce many tied paths, so floating-point rounding determines the result.
    scores = [-9, *(rng.integers(-1, 2) / 10 - len(text) / 10 for text in texts)]
    automaton = PieceAutomaton(
        {text: piece_id for piece_id, text in enumerate(texts, 1)}, unknown=0
    )
    viterbi = Viterbi(automaton, lambda _, piece: scores[piece], ceiling=np.inf)
    characters = rng.choice([97, 98, 99], 4000, p=[0.5, 0.49, 0.01])
    offsets = np.arange(101) * 40

    vectorized_paths = viterbi.best_paths(characters, offsets)
    monkeypatch.setattr(piece_search, "_SIDE_BY_SIDE_CHARS", 0)
    assert np.array_equal(viterbi.best_paths(characters, offsets), vectorized_paths)

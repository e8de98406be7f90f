"""Tests for word and line repetition counts against a pure-Python reference, using synthetic texts."""

import tracemalloc
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.repetition import EncodedUnits
from tests.llm.made_up import generate_text

TEXTS_STRATEGY = st.lists(st.text("aaé \n\r\x0b\x1c\x85", max_size=60), max_size=5)


def in_repeated_windows(units, width):
    windows = [tuple(units[i : i + width]) for i in range(len(units) - width + 1)]
    counts = Counter(windows)
    return len(
        {
            i + k
            for i, window in enumerate(windows)
            if counts[window] > 1
            for k in range(width)
        }
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_counts_are_exact_and_computed_per_text(texts, width):
    texts = texts * 2
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    encoded = map(str.encode, texts)
    words_and_lines = [
        (raw.split(), list(filter(bytes.strip, raw.split(b"\n")))) for raw in encoded
    ]
    for unit_type, units in enumerate(
        (EncodedUnits.words(batch), EncodedUnits.lines(batch))
    ):
        expected_units = [pair[unit_type] for pair in words_and_lines]
        assert units.counts().tolist() == list(map(len, expected_units))
        assert units.later_copies().tolist() == [
            len(x) - len(set(x)) for x in expected_units
        ]
        expected = [in_repeated_windows(x, width) for x in expected_units]
        assert units.in_repeated_windows(width).tolist() == expected


def test_peak_memory_is_a_small_multiple_of_text_size():
    text = pa.array([f"{generate_text(1, 200_000)} {generate_text(1, 1000)}"])
    tracemalloc.start()
    try:
        (n_repeated,) = EncodedUnits.words(text).in_repeated_windows(5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_repeated >= 2000 and peak_bytes < 5 * text.nbytes

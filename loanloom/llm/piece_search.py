"""Segment text into vocabulary pieces with a Viterbi search driven by an Aho-Corasick automaton.

The automaton advances in a single pass over the characters. Its output links list every piece that
ends at the current position, and each of them relaxes that position's best score. The best path is
then recovered by backtracking from the end.
"""

from collections import deque
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np

from loanloom.llm.batches import GOLDEN_RATIO_64

NO_PIECE = -1

# Runs up to this length use the vectorized NumPy search; longer ones are searched individually.
_SIDE_BY_SIDE_CHARS = 96
_MEMO_BITS = 20
_CACHE_ENTRIES = 2**16


class PieceAutomaton:
    """A trie of the pieces, with failure links and output links (Aho and Corasick, 1975).

    ``longest[state]`` is the longest piece that ends in a state, and ``shorter[piece]`` is the next
    longest that ends there. An out-of-vocabulary character is reported as ``unknown``.
    """

    def __init__(self, pieces: Mapping[str, int], unknown: int) -> None:
        self._children: list[dict[int, int]] = [{}]
        piece_by_state = {self._insert(text): piece for text, piece in pieces.items()}
        self.unknown = unknown
        self.lengths = np.ones(max(unknown, *pieces.values()) + 1, np.int64)
        self.lengths[list(pieces.values())] = list(map(len, pieces))
        self.shorter = np.full(len(self.lengths), NO_PIECE)
        self.longest = np.full(len(self._children), unknown)
        self._failure = [0] * len(self._children)

        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for code_point, state in self._children[parent].items():
                self._failure[state] = (
                    self.step(self._failure[parent], code_point) if parent else 0
                )
                suffix_piece = self.longest[self._failure[state]]
                self.longest[state] = piece_by_state.get(state, suffix_piece)
                if parent and state in piece_by_state:
                    self.shorter[piece_by_state[state]] = suffix_piece
                queue.append(state)

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after reading a code point."""
        while state and code_point not in self._children[state]:
            state = self._failure[state]
        return self._children[state].get(code_point, 0)

    def outputs(self, state: int) -> list[tuple[int, int]]:
        """Return ``(piece, length)`` for each piece that ends in a state, longest first."""
        matches, piece = [], self.longest.item(state)
        while piece != NO_PIECE:
            matches.append((piece, self.lengths.item(piece)))
            piece = self.shorter.item(piece)
        return matches

    def _insert(self, text: str) -> int:
        state = 0
        for code_point in map(ord, text):
            if code_point not in self._children[state]:
                self._children[state][code_point] = len(self._children)
                self._children.append({})
            state = self._children[state][code_point]
        return state


class Viterbi:
    """Finds the segmentation that maximizes the sum of ``score(previous piece, piece)``.

    The unknown piece acts as the predecessor of a run's first piece. No path scores above
    ``ceiling``, so the search at a position stops early on reaching it. Ties go to the longer last
    piece. Scores are rounded to single precision, as stored in a model file, and summed as doubles
    regardless of run length.
    """

    def __init__(
        self,
        automaton: PieceAutomaton,
        score: Callable[[int, int], float],
        ceiling: float,
    ) -> None:
        def score_as_float32(previous: int, piece: int) -> float:
            return float(np.float32(score(previous, piece)))

        self._automaton = automaton
        self._ceiling = ceiling
        self._steps = _VectorizedCache(automaton.step, np.int32)
        self._scores = _VectorizedCache(score, np.float32)
        self._score = lru_cache(_CACHE_ENTRIES)(score_as_float32)
        self._outputs = lru_cache(_CACHE_ENTRIES)(automaton.outputs)

    def best_paths(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each code point of the runs, or ``NO_PIECE``."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > _SIDE_BY_SIDE_CHARS
        for start, stop in zip(starts[is_long], offsets[1:][is_long]):
            self._search_one(code_points[start:stop].tolist(), piece_ids[start:stop])
        self._search_many(code_points, starts[~is_long], lengths[~is_long], piece_ids)
        return piece_ids

    def _search_one(self, code_points: list[int], piece_ids: np.ndarray) -> None:
        automaton, state = self._automaton, 0
        path_scores = [0.0]
        last_pieces = [automaton.unknown]
        for end, code_point in enumerate(code_points, 1):
            state = automaton.step(state, code_point)
            best_score = -np.inf
            best_piece = automaton.unknown
            for piece, length in self._outputs(state):
                if (
                    score := path_scores[end - length]
                    + self._score(last_pieces[end - length], piece)
                ) > best_score:
                    best_score, best_piece = score, piece
                if score >= self._ceiling:
                    break
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        end = len(code_points)
        while end:
            piece_ids[end - 1] = last_pieces[end]
            end -= automaton.lengths.item(last_pieces[end])

    def _search_many(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        piece_ids: np.ndarray,
    ) -> None:
        """Vectorized ``_search_one`` over all runs, sorted longest first.

        The flattened tables hold one row per position, with an entry for each run that reaches it.
        """
        automaton = self._automaton
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        widths = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1), "right"
        )
        row_offsets = np.cumsum(widths) - widths
        path_scores = np.full(widths.sum(), -np.inf)
        last_pieces = np.full(widths.sum(), automaton.unknown, np.int32)
        path_scores[: len(starts)] = 0

        states = np.zeros(len(starts), np.int32)
        for end, width in enumerate(widths[1:], 1):
            states = self._steps(states[:width], code_points[starts[:width] + end - 1])
            best_scores, best_pieces = (
                table[row_offsets[end] : row_offsets[end] + width]
                for table in (path_scores, last_pieces)
            )
            runs = np.arange(width)
            pieces = automaton.longest[states]
            while len(runs):
                predecessors = row_offsets[end - automaton.lengths[pieces]] + runs
                scores = path_scores[predecessors] + self._scores(
                    last_pieces[predecessors], pieces
                )
                improved = np.flatnonzero(scores > best_scores[runs])
                best_scores[runs[improved]], best_pieces[runs[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = automaton.shorter[pieces]
                active = np.flatnonzero((pieces != NO_PIECE) & (scores < self._ceiling))
                runs, pieces = runs[active], pieces[active]

        runs, ends = np.arange(len(starts)), lengths
        while len(runs):
            pieces = last_pieces[row_offsets[ends] + runs]
            piece_ids[starts[runs] + ends - 1] = pieces
            ends = ends - automaton.lengths[pieces]
            runs, ends = runs[ends > 0], ends[ends > 0]


class _VectorizedCache:
    """Applies a function of two 32-bit integers to arrays, memoized in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], float], dtype: type) -> None:
        self._function = function
        self._keys = np.full(2**_MEMO_BITS, -1)
        self._values = np.zeros(2**_MEMO_BITS, dtype)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        values = self._values[slots]
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.array(
                [self._function(*divmod(key, 2**32)) for key in new_keys.tolist()]
            )
            values[misses] = results[inverse]
            new_slots, indices = np.unique(self._slots(new_keys), return_index=True)
            self._keys[new_slots], self._values[new_slots] = (
                new_keys[indices],
                results[indices],
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)

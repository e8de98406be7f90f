"""Viterbi scores that make the best path match the byte-pair encoding (BPE) result.

A BPE model's scores are merge priorities, so summing them is meaningless. However, a sequence of
pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Scoring such pairs 0
and all others negative infinity leaves exactly one valid path to each position.
"""

import math
from collections.abc import Mapping

# The successive symbols at one end of a piece during merging, each paired with the lowest priority
# among the merges up to the one that replaces it. The full piece is last, with negative infinity.
_Edge = list[tuple[str, float]]


class MergeScores:
    """Scores pairs of adjacent pieces, given the piece ids and merge priorities."""

    def __init__(self, ids: Mapping[str, int], priorities: Mapping[str, float]) -> None:
        self._texts = {piece: text for text, piece in ids.items()}
        self._priorities = priorities
        self._known_edges: dict[int, tuple[_Edge, _Edge] | None] = {}

    def __call__(self, previous: int, piece: int) -> float:
        if piece not in self._texts:
            return 0.0
        if (edges := self._edges(piece)) is None:
            return -math.inf
        if previous not in self._texts:
            return 0.0
        return (
            0.0 if self._stay_apart(self._edges(previous)[1], edges[0]) else -math.inf
        )

    def _stay_apart(self, left: _Edge, right: _Edge) -> bool:
        """Replay merges by priority, leftmost first, and check that none crosses the boundary."""
        i = j = 0
        while True:
            (left_symbol, left_priority), (right_symbol, right_priority) = (
                left[i],
                right[j],
            )
            cross_priority = self._priorities.get(left_symbol + right_symbol, -math.inf)
            if cross_priority > left_priority and cross_priority >= right_priority:
                return False
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _edges(self, piece: int) -> tuple[_Edge, _Edge] | None:
        if piece not in self._known_edges:
            self._known_edges[piece] = self._merge(self._texts[piece])
        return self._known_edges[piece]

    def _merge(self, text: str) -> tuple[_Edge, _Edge] | None:
        """Return a piece's left and right edges, or ``None`` if merging cannot produce it."""
        symbols = list(text)
        left_edge, right_edge = {}, {}
        while len(symbols) > 1:
            pair_priorities = [
                self._priorities.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            if (priority := max(pair_priorities)) == -math.inf:
                return None
            for edge, symbol in ((left_edge, symbols[0]), (right_edge, symbols[-1])):
                edge[symbol] = min(priority, edge.get(symbol, math.inf))
            index = pair_priorities.index(priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*left_edge.items(), (text, -math.inf)], [
            *right_edge.items(),
            (text, -math.inf),
        ]

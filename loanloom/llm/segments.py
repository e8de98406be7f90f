"""Find high-scoring segments in a score sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

# Weight of the prior, in observed segments. The prior decay is 1, the theoretical value for
# log-odds scores.
_PRIOR_SEGMENTS = 20


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower_neighbour: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` yields, for each positive score in order, its position and the cumulative
    sum of all scores before and after it. Segments are not merged if the gain is exactly zero.
    """
    candidates: list[_Candidate] = []
    for position, total_before, total_after in positive_scores:
        first = position
        while True:
            lower_index = len(candidates) - 1
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower_neighbour
            if lower_index < 0 or candidates[lower_index].total_after >= total_after:
                break
            first = candidates[lower_index].first
            total_before = candidates[lower_index].total_before
            del candidates[lower_index:]
        candidates.append(
            _Candidate(first, position, total_before, total_after, lower_index)
        )
    return [
        Segment(c.first, c.last, c.total_after - c.total_before) for c in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    A random sequence of n positions is expected to have ``exp(log_rate) * n * exp(-decay * s)``
    segments scoring at least s, so the maximum score follows a Gumbel distribution.
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_positions: int, n_segments: int, total_excess: float, floor: float
    ) -> Self:
        """Fit to ``n_segments`` background segments that exceed ``floor`` by ``total_excess``."""
        decay = (n_segments + _PRIOR_SEGMENTS) / (total_excess + _PRIOR_SEGMENTS)
        return cls(
            math.log((n_segments + 1) / (n_positions + 1)) + decay * floor, decay
        )

    def surprise(self, score: float, n_positions: int) -> float:
        """Return the negative log p-value of any segment scoring at least ``score``."""
        normalized = self._normalized(score, n_positions)
        return (
            normalized
            if normalized > 30
            else -math.log(-math.expm1(-math.exp(-normalized)))
        )

    def joint_surprise(self, scores: Sequence[float], n_positions: int) -> float:
        """Return the negative log p-value of the top scores' sum (Karlin and Altschul, 1993)."""
        sorted_scores = sorted(scores, reverse=True)
        best = self.surprise(sorted_scores[0], n_positions) if sorted_scores else 0.0
        total = 0.0
        for count, score in enumerate(sorted_scores, 1):
            # The tail approximation only holds for segments that are individually unlikely.
            if (normalized := self._normalized(score, n_positions)) < 1:
                break
            total += normalized
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            best = max(best, total - (count - 1) * math.log(total) + log_factorials)
        return best

    def _normalized(self, score: float, n_positions: int) -> float:
        return self.decay * score - self.log_rate - math.log(n_positions)

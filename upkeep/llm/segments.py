"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """The word range ``[first, stop)`` and its total score."""

    first: int
    stop: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1.
    """

    first: int
    stop: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_cost: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    The sequence has positive ``scores`` at the ascending ``positions`` and ``-gap_cost`` elsewhere.
    """
    candidates: list[_CandidateSegment] = []
    total, stop = 0.0, 0
    for position, score in zip(positions, scores):
        first = position
        total_before = total - gap_cost * (position - stop)
        total, stop = total_before + score, position + 1
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].after >= total:
                break
            to_merge = candidates[lower_idx]
            del candidates[lower_idx:]
            first = to_merge.first
            total_before = to_merge.before
            lower_idx = to_merge.lower
        candidates.append(
            _CandidateSegment(first, stop, total_before, total, lower_idx)
        )
    return [Segment(seg.first, seg.stop, seg.after - seg.before) for seg in candidates]


@dataclass(frozen=True)
class ChanceSegments:
    """Extreme-value distribution of segment scores in clean text (Karlin and Altschul, 1990).

    In n words, ``rate * n * exp(-decay * (s - floor))`` segments are expected to reach score s by
    chance, so the maximum score follows a Gumbel distribution whose location grows with log n.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, n_segments: int, total_score: float, n_words: int, floor: float
    ) -> "ChanceSegments":
        """Fit the peaks over the threshold ``floor`` by maximum likelihood.

        Adds one pseudo-observation with the theoretical decay rate of 1.
        """
        excess = max(total_score - floor * n_segments, 0)
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (excess + 1), floor
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the surprisal, ``-log P(max segment score >= score)``, for ``n_words`` words."""
        log_expected = math.log(self.rate * n_words) - self.decay * (score - self.floor)
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range ``[start, end)``, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time with the Ruzzo-Tompa algorithm.

    These are the best-scoring segment and, recursively, the best ones to its left and right. Ties
    favour shorter segments.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower cumulative
    # score. This lets the search skip the segments in between.
    predecessors: list[int] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        current = Segment(
            pos, pos + 1, float(prefix_sums[pos]), float(prefix_sums[pos + 1])
        )
        index = len(segments) - 1
        while index >= 0:
            previous = segments[index]
            if previous.before >= current.before:
                index = predecessors[index]
            elif previous.after < current.after:
                current = previous._replace(end=current.end, after=current.after)
                merge_start, index = index, predecessors[index]
                del segments[merge_start:], predecessors[merge_start:]
            else:
                break
        segments.append(current)
        predecessors.append(index)
    return segments


class ExtremeValueDistribution(NamedTuple):
    """Karlin-Altschul statistics: segment scores that arise by chance have an exponential tail.

    Background text has ``rate`` segments per item that score at least ``floor``. Each additional
    point of score divides that rate by ``exp(decay)``.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(
        cls, floor: float, n_items: int, n_segments: int, total_score: float
    ) -> ExtremeValueDistribution:
        """Fit to the segments of background text. Add-one smoothing allows for zero segments."""
        excess_score = total_score - floor * n_segments
        return cls(
            floor,
            (n_segments + 1) / (n_items + 1),
            (n_segments + 1) / (excess_score + 1),
        )

    def log_expected(self, score: float, n_items: int) -> float:
        """Return the log E-value: the log of how many segments would reach ``score`` by chance."""
        return math.log(self.rate * n_items) - self.decay * (score - self.floor)

    def evidence(self, scores: Iterable[float], n_items: int) -> float:
        """Sum the negative log E-values of the segments with an E-value below 1."""
        return sum(max(-self.log_expected(score, n_items), 0.0) for score in scores)

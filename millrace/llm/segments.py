"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before. These back-pointers keep the scan linear.
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return the highest-scoring segment and, recursively, those to its left and right.

    Segments are (start, exclusive end, score) tuples ordered by position. None has a zero-sum prefix or suffix.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for i, score in enumerate(scores):
        start = i
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        candidates.append(_Candidate(start, i + 1, total_before, total, lower_index))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]

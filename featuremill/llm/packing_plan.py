"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

Plan size and running time depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3
BACKTRACK_FRACTIONS = (0, 1 / 8, 1 / 4, 1 / 2, 3 / 4)


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each with the piece counts in ``lengths`` and ``gap`` unused tokens."""

    gap: int
    copies: int
    lengths: Counter[int]


class SubsetSumIndex:
    """An index of available single lengths, pairs and triples, keyed by combination size and sum.

    Buckets are populated lazily. Each stores the largest length of its combinations; the other lengths are in the
    bucket for the remaining sum. Available counts only decrease, so infeasible entries are pruned permanently.
    """

    def __init__(self, available: np.ndarray):
        self.stock = available
        self.buckets: dict[tuple[int, int], np.ndarray] = {}

    def find(self, size: int, total: int) -> tuple[int, ...] | None:
        """Find ``size`` available lengths that sum to ``total``, preferring balanced splits to save short pieces."""
        if size == 1:
            return (total,) if self.stock[total] else None
        candidates = self.buckets.get((size, total))
        if candidates is None:
            candidates = np.arange(-(-total // size), total - size + 2, dtype=np.int32)
        if len(candidates):
            candidates = candidates[
                (self.stock[candidates] > 0)
                & (size > 2 or self.stock[total - candidates] > 0)
            ]
        for i, length in enumerate(candidates.tolist()):
            rest = self.find(size - 1, total - length)
            if rest and self.stock[length] > rest.count(length):
                self.buckets[size, total] = candidates[i:]
                return (length, *rest)
        self.buckets[size, total] = np.empty(0, np.int32)
        return None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the smallest indexed combination of available lengths that sums to ``gap``, or ``None``."""
        matches = (self.find(size, gap) for size in range(1, MAX_COMBINATION_SIZE + 1))
        return next(filter(None, matches), None) if gap else ()


def _find_exact_fit(
    index: SubsetSumIndex, length: int, capacity: int
) -> Counter[int] | None:
    """Find a combination of available lengths that includes ``length`` and fills a sequence exactly.

    Greedily adds the longest piece that fits until a combination fills the gap, so short pieces are packed too.
    """
    available = index.stock
    reserved = Counter()
    gap = capacity
    complement = None
    while length and complement is None:
        reserved[length] += 1
        available[length] -= 1
        gap -= length
        length = int(np.flatnonzero(available[: gap + 1]).max(initial=0))
        if gap <= MAX_COMBINATION_SIZE * length:
            complement = index.complement(gap)
    available[list(reserved)] += list(reserved.values())
    return None if complement is None else reserved + Counter(complement)


def _exact_fit_patterns(available: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Build exact-fit patterns, longest pieces first, repeating each as often as possible. Mutates ``available``."""
    index, patterns = SubsetSumIndex(available), []
    for first_length in range(capacity, 0, -1):
        while available[first_length] and (
            lengths := _find_exact_fit(index, first_length, capacity)
        ):
            copies = min(
                int(available[length]) // count for length, count in lengths.items()
            )
            available[list(lengths)] -= [copies * count for count in lengths.values()]
            patterns.append(PackingPattern(0, copies, lengths))
    return patterns


def _best_fit_patterns(available: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling identical sequences in bulk."""
    patterns = [PackingPattern(capacity, int(available.sum()), Counter())]
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            gap, copies, lengths = patterns.pop(
                bisect_left(patterns, length, key=lambda pattern: pattern.gap)
            )
            per_seq = min(remaining, gap // length)
            num_sequences = min(copies, remaining // per_seq)
            remaining -= num_sequences * per_seq
            extended = PackingPattern(
                gap - per_seq * length,
                num_sequences,
                lengths + Counter({length: per_seq}),
            )
            for pattern in (
                extended,
                PackingPattern(gap, copies - num_sequences, lengths),
            ):
                if pattern.copies:
                    insort(patterns, pattern, key=lambda pattern: pattern.gap)
    return [pattern for pattern in patterns if pattern.lengths]


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length: exact fits first, then best fit.

    The last exact fits can consume short pieces that would pack better with the remainder, so they are backtracked
    when that reduces the number of sequences.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"the length of a piece must be between 1 and {capacity}")
    available = np.zeros(capacity + 1, np.int64)
    available[list(counts)] = list(counts.values())
    exact_fits = _exact_fit_patterns(available, capacity)
    plans = []
    for fraction in BACKTRACK_FRACTIONS:
        num_retained = len(exact_fits) - int(fraction * len(exact_fits))
        remaining = available.copy()
        for _, copies, lengths in exact_fits[num_retained:]:
            remaining[list(lengths)] += [copies * count for count in lengths.values()]
        plans.append(
            exact_fits[:num_retained] + _best_fit_patterns(remaining, capacity)
        )
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))

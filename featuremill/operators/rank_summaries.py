"""Exact AUC for many score sets over the same rows, such as one per boosted tree, without exploding the scores.

Tasks build mergeable histograms of positive and negative counts for each score set. These determine the order of all
pairs in different bins or in a single-valued bin. Only the remaining, mixed bins need more work: oversized ones are
subdivided, and the rest are resolved exactly from their sorted scores, packed as binary arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASES_PER_TASK = 1 << 20
REFINEMENT = 32

# Initial bin edges, evenly spaced in log-odds to suit probabilities; other scores just need more refinement.
FIRST_CUTS = 1 / (1 + np.exp(-np.linspace(-16, 16, 257)))

ScoringFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray, np.ndarray]]
]


class RankSummary(NamedTuple):
    """A histogram of ordered score bins, each spanning ``low`` to ``high``, with positive and negative counts."""

    low: np.ndarray
    high: np.ndarray
    n_pos: np.ndarray
    n_neg: np.ndarray

    def where(self, mask: np.ndarray) -> RankSummary:
        """Filter the bins by a boolean mask."""
        return RankSummary(*(values[mask] for values in self))

    def mixed(self) -> RankSummary:
        """Return the unresolved bins: those with both classes and more than one distinct score."""
        return self.where((self.low < self.high) & (self.n_pos > 0) & (self.n_neg > 0))

    def wins(self) -> float:
        """Count the pairs in which the positive scores higher. Pairs within a bin count as 0.5."""
        return float((self.n_pos * (self.n_neg.cumsum() - self.n_neg / 2)).sum())

    def auc(self, correction: float = 0.0) -> float | None:
        """Return the AUC after adding the mixed bins' ``correction`` to the wins, or None if a class is empty."""
        n_pairs = float(self.n_pos.sum() * self.n_neg.sum())
        return (self.wins() + correction) / n_pairs if n_pairs else None


class SortedScores(NamedTuple):
    """The scores of ``positives`` and of ``negatives``, each in ascending order."""

    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray, is_positive: np.ndarray) -> SortedScores:
        """Sort each class's scores separately, which avoids tracking labels through an argsort."""
        return cls(
            np.sort(scores.compress(is_positive)),
            np.sort(scores.compress(~is_positive)),
        )

    def binned(self, edges: np.ndarray) -> RankSummary:
        """Bin the scores by inclusive upper ``edges``, plus an overflow bin, and drop empty bins."""
        low = np.full(len(edges) + 1, np.inf)
        high = np.full(len(edges) + 1, -np.inf)
        counts = []
        for scores in self:
            bounds = np.concatenate(
                [[0], scores.searchsorted(edges, side="right"), [len(scores)]]
            )
            counts.append(np.diff(bounds).astype(float))
            non_empty = np.flatnonzero(counts[-1])
            low[non_empty] = np.minimum(low[non_empty], scores[bounds[non_empty]])
            high[non_empty] = np.maximum(
                high[non_empty], scores[bounds[non_empty + 1] - 1]
            )
        return RankSummary(low, high, *counts).where(sum(counts) > 0)

    def inside(self, bins: RankSummary) -> SortedScores:
        """Return the scores that fall within ``bins``, which must contain at least one bin."""

        def slice_by_bin(scores: np.ndarray) -> list[np.ndarray]:
            bounds = zip(
                scores.searchsorted(bins.low),
                scores.searchsorted(bins.high, side="right"),
            )
            return [scores[start:end] for start, end in bounds]

        return SortedScores(
            *(np.concatenate(slice_by_bin(scores), dtype=float) for scores in self)
        )

    def wins(self) -> float:
        """Count the pairs in which the positive scores higher (Mann-Whitney U). Ties count as 0.5."""
        return (
            sum(
                int(self.negatives.searchsorted(self.positives, side).sum())
                for side in ("left", "right")
            )
            / 2
        )

    def auc(self) -> float | None:
        """Return the AUC, or None if a class is empty."""
        n_pairs = len(self.positives) * len(self.negatives)
        return self.wins() / n_pairs if n_pairs else None


def _iter_sorted_scores(
    score_fn: ScoringFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, SortedScores]]:
    return (
        (key, SortedScores.of(scores, labels))
        for key, scores, labels in score_fn(batches)
        if len(scores)
    )


def _compute_rank_summaries(
    df: DataFrame, score_fn: ScoringFn, edges: Mapping[int, np.ndarray]
) -> dict[int, RankSummary]:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, scores in _iter_sorted_scores(score_fn, batches):
            key_edges = edges.get(key, FIRST_CUTS)
            bins = scores.binned(key_edges)
            yield pa.record_batch(
                {
                    "key": [key] * len(bins.low),
                    "bin": key_edges.searchsorted(bins.low),
                    **bins._asdict(),
                }
            )

    partials = df.mapInArrow(
        build_histograms,
        "key bigint, bin bigint, low double, high double, n_pos double, n_neg double",
    )
    merged = partials.groupBy("key", "bin").agg(
        F.min("low"), F.max("high"), F.sum("n_pos"), F.sum("n_neg")
    )
    by_key = merged.toArrow().to_pandas().sort_values("bin").groupby("key")
    return {key: RankSummary(*bins.to_numpy(float).T[2:]) for key, bins in by_key}


def _compute_win_corrections(
    df: DataFrame,
    score_fn: ScoringFn,
    mixed: Mapping[int, RankSummary],
    scores_per_task: int,
) -> dict[int, float]:
    """Compute each score set's win count correction from the exact order within its ``mixed`` bins."""

    def pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, scores in _iter_sorted_scores(score_fn, batches):
            bins = mixed[key]
            task_ids = np.cumsum(bins.n_pos + bins.n_neg) // scores_per_task
            for task_id in np.unique(task_ids):
                task_scores = scores.inside(bins.where(task_ids == task_id))
                packed = {
                    name: [values.tobytes()]
                    for name, values in task_scores._asdict().items()
                }
                yield pa.record_batch({"key": [key], "task": [int(task_id)], **packed})

    def resolve_bins(table: pa.Table) -> pa.Table:
        key = table["key"][0].as_py()
        scores = SortedScores(
            *(
                np.sort(np.frombuffer(b"".join(table[name].to_pylist())))
                for name in SortedScores._fields
            )
        )
        return pa.table(
            {
                "key": [key],
                "correction": [scores.wins() - scores.binned(mixed[key].high).wins()],
            }
        )

    grouped = df.mapInArrow(
        pack_scores, "key bigint, task bigint, positives binary, negatives binary"
    ).groupBy("key", "task")
    return dict(
        grouped.applyInArrow(resolve_bins, "key bigint, correction double")
        .groupBy("key")
        .sum("correction")
        .collect()
    )


def exact_aucs(
    df: DataFrame, score_fn: ScoringFn, scores_per_task: int = CASES_PER_TASK
) -> dict[int, float | None]:
    """Compute the exact AUC of each non-empty score set. Ties count as 0.5.

    ``score_fn`` takes a partition's batches and yields ``(key, scores, is_positive)`` tuples. Scores must be finite.
    """
    edges: dict[int, np.ndarray] = {}
    while True:
        summaries = _compute_rank_summaries(df, score_fn, edges)
        mixed = {key: summary.mixed() for key, summary in summaries.items()}
        oversized = {
            key: bins.where(bins.n_pos + bins.n_neg > scores_per_task)
            for key, bins in mixed.items()
        }
        if not any(len(bins.low) for bins in oversized.values()):
            break
        for key, bins in oversized.items():
            edges[key] = np.union1d(
                edges.get(key, FIRST_CUTS),
                np.linspace(bins.low, bins.high, REFINEMENT, False),
            )
    has_mixed_bins = any(len(bins.low) for bins in mixed.values())
    corrections = (
        _compute_win_corrections(df, score_fn, mixed, scores_per_task)
        if has_mixed_bins
        else {}
    )
    return {
        key: summary.auc(corrections.get(key, 0.0))
        for key, summary in summaries.items()
    }

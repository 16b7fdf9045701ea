"""Expressions for fixed-length token sequences, span start/end targets and their cross-entropy loss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuremill.functions.arrays import one_hot, pad_to

# Each sequence begins with the start and condition tokens, so token or word 0 is at index 2.
PREFIX_LENGTH = 2

PROBABILITY_CLIP = 1e-7


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence length and special token ids for the layout ``[start, condition, tokens..., end, padding...]``."""

    length: int = 310
    start_id: int = 0
    pad_id: int = 1
    end_id: int = 2

    @property
    def capacity(self) -> int:
        """Maximum number of text tokens per sequence."""
        return self.length - PREFIX_LENGTH - 1


def pack_sequence(
    token_ids: Column, condition_id: Column, layout: SequenceLayout
) -> dict[str, Column]:
    """Build ``input_ids``, ``attention_mask`` and ``token_type_ids``. Truncation preserves the end token."""
    prefix = F.array(F.lit(layout.start_id), condition_id)
    unpadded_ids = F.concat(
        prefix, F.slice(token_ids, 1, layout.capacity), F.lit([layout.end_id])
    )
    return {
        "input_ids": pad_to(unpadded_ids, layout.length, layout.pad_id),
        "attention_mask": pad_to(
            F.array_repeat(F.lit(1), F.size(unpadded_ids)), layout.length, 0
        ),
        "token_type_ids": F.array_repeat(F.lit(0), layout.length),
    }


def align_span(
    token_starts: Column,
    token_ends: Column,
    span_start: Column,
    span_end: Column,
    layout: SequenceLayout,
) -> dict[str, Column]:
    """Build one-hot ``start_tokens`` and ``end_tokens`` for the first and last retained tokens overlapping the span.

    ``token_starts`` and ``token_ends`` are ascending character offsets. Both targets are all zeros if nothing overlaps.
    """
    first_idx = F.size(F.filter(token_ends, lambda end: end <= span_start))
    last_idx = (
        F.least(
            F.size(F.filter(token_starts, lambda start: start < span_end)),
            F.lit(layout.capacity),
        )
        - 1
    )
    return {
        "start_tokens": one_hot(
            F.when(first_idx <= last_idx, first_idx + PREFIX_LENGTH), layout.length
        ),
        "end_tokens": one_hot(
            F.when(first_idx <= last_idx, last_idx + PREFIX_LENGTH), layout.length
        ),
    }


def smoothed_cross_entropy(
    probs: Column, target: Column, smoothing: float = 0.1
) -> Column:
    """Compute cross-entropy with label smoothing, after normalizing and clipping ``probs``.

    A target past the end of the array yields only the uniform smoothing term. A null target yields null.
    """

    def compute_loss(prob_sum: Column) -> Column:
        def neg_log_prob(prob: Column) -> Column:
            normalized = F.try_divide(prob, prob_sum)
            return -F.log(
                F.least(
                    F.greatest(normalized, F.lit(PROBABILITY_CLIP)),
                    F.lit(1 - PROBABILITY_CLIP),
                )
            )

        nll_sum = F.aggregate(
            probs, F.lit(0.0), lambda acc, prob: acc + neg_log_prob(prob)
        )
        target_nll = F.when(
            target < F.size(probs), neg_log_prob(F.get(probs, target))
        ).when(target.isNotNull(), 0.0)
        return (1 - smoothing) * target_nll + smoothing * F.try_divide(
            nll_sum, F.size(probs)
        )

    return F.aggregate(probs, F.lit(0.0), lambda acc, prob: acc + prob, compute_loss)

"""Task-local prefix filtering with multiple global shingle orderings (Rong et al., 2013) and candidate verification.

Under any ordering, two sets with Jaccard similarity t share a shingle among the first n - ceil(t n) + 1 of each. All
orderings here start with the shingles unique to one text, which only take up prefix positions. The rest are sorted:

0. by ascending frequency;
1. and 2. by two different hashes of the frequency. Shingles from the same passage have about the same frequency and
   stay together, so texts that only share a passage rarely have it in their prefixes under every ordering.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featuremill.llm.batches import offsets_to_segment_ids, unpack_binary
from featuremill.llm.shingles import ShingleSet
from featuremill.llm.words import factorize, mix64

ORDERS = 3
PARITY_WORDS = 4
MAX_MATRIX_CELLS = 1 << 22

# Only the first three fields are populated for a text that cannot match any other.
PROFILE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "node": pa.int64(),
        "size": pa.int64(),
        "family": pa.int64(),
        "centrality": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "lead": pa.int64(),
        "masks": pa.list_(pa.int64()),
        "parities": pa.list_(pa.int64()),
        "shared": pa.binary(),
        "in_prefix": pa.binary(),
    }
)


def _prefix_length(shingles: ShingleSet, min_overlap: Fraction) -> int:
    """Return the number of shared shingles in the prefix, given the fraction of the set that a match must contain."""
    return (
        len(shingles.shared)
        + (-shingles.size * min_overlap.numerator // min_overlap.denominator)
        + 1
    )


def _build_profile(shingles: ShingleSet, threshold: Fraction) -> dict:
    size, shared, frequencies = shingles
    prefix_length = _prefix_length(shingles, threshold)
    if size == 0 or prefix_length <= 0:
        return {}
    ranks = [
        frequencies,
        *(mix64(frequencies + np.uint64(seed << 32)) for seed in range(1, ORDERS)),
    ]
    orders = [rank.argsort(kind="stable") for rank in ranks]
    mask_bits = [
        np.uint64(1) << (rank[order[:prefix_length]] & np.uint64(63))
        for rank, order in zip(ranks[1:], orders[1:])
    ]
    bucket_counts = np.bincount(
        (shared % np.uint64(64 * PARITY_WORDS)).astype(np.intp),
        minlength=64 * PARITY_WORDS,
    )
    in_prefix = np.zeros(len(shared), np.uint8)
    for bit, order in enumerate(orders):
        in_prefix[order[:prefix_length]] |= 1 << bit
    # Near-duplicates share their mid-frequency shingles: rarer ones are edits and more common ones are boilerplate.
    median_frequency = int(frequencies[orders[0][len(shared) // 2]])
    is_frequent = frequencies >= median_frequency / 2
    return {
        "family": shared[is_frequent & (frequencies <= median_frequency * 2.0)]
        .view(np.int64)
        .min(),
        "centrality": 2 * np.count_nonzero(is_frequent) - size,
        "prefix": shared[orders[0][:prefix_length]].view(np.int64),
        # A match of equal or greater size needs a larger overlap, so it must intersect this shorter prefix.
        "lead": _prefix_length(shingles, 2 * threshold / (1 + threshold)),
        "masks": np.bitwise_or.reduce(mask_bits, axis=1).view(np.int64),
        "parities": np.packbits(bucket_counts & 1).view(np.int64),
        "shared": shared.tobytes(),
        "in_prefix": in_prefix.tobytes(),
    }


def profile_sets(
    texts: pa.Table, sets: Sequence[ShingleSet], threshold: Fraction
) -> pa.Table:
    """Build one ``PROFILE_SCHEMA`` row per text. ``in_prefix`` has one bit per ordering for each shared shingle.

    ``family`` is a MinHash that near-duplicates usually share. It only affects which texts are co-located.
    ``masks`` hash the prefixes of the later orderings to 64 bits each, so disjoint masks imply disjoint prefixes. The
    Hamming distance between two sets' ``parities`` is a lower bound on the size of their symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """
    keyed_sets = zip(texts["key"].to_pylist(), texts["node"].to_pylist(), sets)
    rows = [
        {
            "key": key,
            "node": node,
            "size": shingles.size,
            **_build_profile(shingles, threshold),
        }
        for key, node, shingles in keyed_sets
    ]
    return pa.Table.from_pylist(rows, PROFILE_SCHEMA)


class _ShingleEntries(NamedTuple):
    """Parallel arrays of text index, shingle code and prefix bits for one side of a comparison."""

    owners: np.ndarray
    codes: np.ndarray
    in_prefix: np.ndarray

    def where(self, mask: np.ndarray) -> _ShingleEntries:
        return _ShingleEntries(*(values[mask] for values in self))


def _count_overlaps(
    left: _ShingleEntries, right: _ShingleEntries, shape: tuple[int, int], n_codes: int
) -> np.ndarray:
    """Count the shingles shared by each left-right pair of texts, using binary matrix products of bounded size."""
    is_common = (np.bincount(left.codes, minlength=n_codes) > 0) & (
        np.bincount(right.codes, minlength=n_codes) > 0
    )
    code_to_column = np.where(is_common, np.cumsum(is_common) - 1, -1)
    n_columns = np.count_nonzero(is_common)
    block_size = MAX_MATRIX_CELLS // max(shape)
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, n_columns, block_size):
        matrices = [
            np.zeros((n_texts, min(block_size, n_columns - start)), np.float32)
            for n_texts in shape
        ]
        for matrix, side in zip(matrices, (left, right)):
            columns = code_to_column[side.codes] - start
            in_block = (columns >= 0) & (columns < block_size)
            matrix[side.owners[in_block], columns[in_block]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def find_similar_pairs_in_cell(
    cell: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find similar pairs between the profiles on ``side`` 0 and 1, or within side 0 if side 1 is empty.

    Returns the left row indices, right row indices and Jaccard similarities. Only pairs that pass the length filter
    and the prefix filter for every ordering are verified.
    """
    sizes = cell["size"].to_numpy()
    is_right = cell["side"].to_numpy() == 1
    (shared, offsets), (in_prefix, _) = unpack_binary(
        cell["shared"], np.uint64
    ), unpack_binary(cell["in_prefix"])
    text_indices = offsets_to_segment_ids(offsets)
    codes = factorize(shared)
    side_masks = (~is_right, is_right if is_right.any() else ~is_right)
    left, right = (
        _ShingleEntries((np.cumsum(mask) - 1)[text_indices], codes, in_prefix).where(
            mask[text_indices]
        )
        for mask in side_masks
    )
    left_rows, right_rows = map(np.flatnonzero, side_masks)
    left_sizes = sizes[left_rows, None]
    right_sizes = sizes[None, right_rows]
    numerator, denominator = threshold.as_integer_ratio()

    is_candidate = denominator * np.minimum(
        left_sizes, right_sizes
    ) >= numerator * np.maximum(left_sizes, right_sizes)
    if not is_right.any():
        is_candidate = np.triu(is_candidate, 1)
    for order_bit in (*(1 << order for order in range(ORDERS)), None):
        left, right = left.where(is_candidate.any(axis=1)[left.owners]), right.where(
            is_candidate.any(axis=0)[right.owners]
        )
        entries = (
            side.where(side.in_prefix & order_bit > 0) if order_bit else side
            for side in (left, right)
        )
        overlaps = _count_overlaps(*entries, is_candidate.shape, codes.max() + 1)
        is_candidate &= overlaps > 0
    union_sizes = left_sizes + right_sizes - overlaps
    pairs = np.nonzero(
        is_candidate & (denominator * overlaps >= numerator * union_sizes)
    )
    return (
        left_rows[pairs[0]],
        right_rows[pairs[1]],
        overlaps[pairs] / union_sizes[pairs],
    )

"""Dense histogram aggregation for many rows and few cells, minimizing the number of passes over the rows.

Each pass accumulates two terms, packed as the real and imaginary parts of a complex number. With enough rows, it also
covers two features by building their joint histogram and marginalizing it. All sums are exact, so the result is
bit-identical with or without these optimizations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

# Minimum rows per cell for a joint histogram to be worth the cost of zeroing and marginalizing it.
ROWS_PER_JOINT_CELL = 4


def _pack_as_complex(terms: np.ndarray) -> np.ndarray:
    """Pack pairs of terms into complex values. With an odd number of terms, prepend ones to count the rows."""
    components = [1.0] * (len(terms) % 2) + list(terms)
    pairs = np.empty((len(components) // 2, terms.shape[1]), complex)
    for pair, values in zip(pairs, batched(components, 2)):
        pair.real, pair.imag = values
    return pairs


def _sweep(cells: np.ndarray, pair: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, complex)
    np.add.at(sums, cells, pair)
    return sums


def dense_sums(
    columns: Iterable[np.ndarray],
    slots: np.ndarray,
    terms: np.ndarray,
    n_slots: int,
    n_bins: int,
) -> Iterator[np.ndarray]:
    """For each of the binned ``columns``, yield the row counts followed by the sums of ``terms``, by slot and bin."""
    is_unweighted = bool((terms[0] == 1).all())
    pairs = _pack_as_complex(terms[is_unweighted:])
    has_counts = len(terms[is_unweighted:]) % 2
    group_size = 2 if len(slots) >= ROWS_PER_JOINT_CELL * n_slots * n_bins**2 else 1
    offsets = (slots * n_bins).astype(np.min_scalar_type(n_slots * n_bins**group_size))
    for column_group in batched(columns, group_size):
        cells, size = offsets + column_group[0], n_slots * n_bins ** len(column_group)
        cells = (
            cells if len(column_group) == 1 else cells * n_bins + column_group[1]
        ).astype(np.intp)
        histograms = [] if has_counts else [np.bincount(cells, minlength=size)]
        histograms += [_sweep(cells, pair, size) for pair in pairs]
        for subscripts in ["sab->sa", "sab->sb"][: len(column_group)]:
            marginals = (
                np.einsum(subscripts, histogram.reshape(n_slots, n_bins, -1))
                for histogram in histograms
            )
            sums = [
                part
                for total in marginals
                for part in (total.real, total.imag)[: 1 + np.iscomplexobj(total)]
            ]
            yield np.array(sums[:is_unweighted] + sums, float)

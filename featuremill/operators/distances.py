"""Nearest-neighbour and radius search between two point sets that fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from featuremill.operators.matrices import to_lists, to_matrix

PAIRS_PER_STEP = 1 << 18

# Rounding error bound for squared distances computed by matrix product, relative to the squared norms.
PRODUCT_ERROR = 1e-12


def close_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    k: int | None = None,
    radius: float | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query index, point index, distance) for each query's ``k`` nearest points, or those within ``radius``.

    A matrix product with an error margin prunes most pairs. The remaining distances are computed directly, so
    identical rows are exactly 0 apart. Nearest neighbours are sorted by ascending distance, then by index.
    """
    centre = np.median(points, axis=0)
    centred = points - centre
    point_sq_norms = np.square(centred).sum(axis=1)
    batch_size = max(16, PAIRS_PER_STEP // len(points))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - centre
        query_sq_norms = np.square(batch).sum(axis=1)
        lower_bound = (-2 * batch) @ centred.T + point_sq_norms * (1 - PRODUCT_ERROR)
        if k is None:
            threshold = radius * radius * (1 + PRODUCT_ERROR) - query_sq_norms
        else:
            kth = min(k, len(points)) - 1
            threshold = np.partition(
                lower_bound + 2 * PRODUCT_ERROR * point_sq_norms, kth, axis=1
            )[:, kth]
        is_candidate = ~(
            lower_bound > (threshold + 2 * PRODUCT_ERROR * query_sq_norms)[:, None]
        )
        query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(points))
        query_idx += start
        distance = np.sqrt(
            sum(
                np.square(q[query_idx] - p[point_idx])
                for q, p in zip(queries.T, points.T)
            )
        )
        if k is None:
            selected = np.flatnonzero(distance <= radius)
        else:
            selected = np.lexsort((distance, query_idx))[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
        yield query_idx[selected], point_idx[selected], distance[selected]


def nearest_centres(
    rows: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre (lowest on ties) and the distance to it.

    As in :func:`close_pairs`, a matrix product prunes pairs before exact distances are computed.
    """
    origin = np.median(centres, axis=0)
    shifted_rows = rows - origin
    shifted_centres = centres - origin
    sq_norms = np.square(shifted_rows).sum(axis=1)[:, None] + np.square(
        shifted_centres
    ).sum(axis=1)
    estimate = sq_norms + shifted_rows @ (-2 * shifted_centres.T)
    margin = PRODUCT_ERROR * sq_norms + np.finfo(float).tiny
    row_idx, centre_idx = np.nonzero(
        ~(estimate - margin > (estimate + margin).min(axis=1, keepdims=True))
    )
    sq_distances = np.full(estimate.shape, np.inf)
    for start in range(0, len(row_idx), len(rows)):
        pairs = (
            row_idx[start : start + len(rows)],
            centre_idx[start : start + len(rows)],
        )
        sq_distances[pairs] = np.square(rows[pairs[0]] - centres[pairs[1]]).sum(axis=1)
    return sq_distances.argmin(axis=1), np.sqrt(sq_distances.min(axis=1))


def nearest_among(
    queries: pa.Table, points: pa.Table, k: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's ``k`` nearest ``points`` and the distance to the k-th (infinite if there are fewer)."""
    n_neighbours = min(k, len(points))
    index = np.zeros(0, np.int64)
    distance = np.zeros(0)
    if n_neighbours and len(queries):
        points = points.sort_by("key")
        pairs = close_pairs(
            to_matrix(queries["point"]), to_matrix(points["point"]), k=k
        )
        _, index, distance = map(np.concatenate, zip(*pairs))
    neighbours = pa.StructArray.from_arrays(
        [distance, points["key"].take(index).combine_chunks()], ["distance", "key"]
    )
    radii = distance[k - 1 :: k] if n_neighbours == k else np.full(len(queries), np.inf)
    return to_lists(neighbours, np.full(len(queries), n_neighbours)), radii

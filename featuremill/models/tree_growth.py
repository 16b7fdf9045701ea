"""Level-wise decision tree construction from histograms that can be merged across any partitioning of the rows."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from heapq import heappush, heapreplace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featuremill.models.dense_sums import dense_sums
from featuremill.models.settings import BEST_FIRST, BY_LEVEL, SYMMETRIC

TREE_COLUMNS = (
    "feature array<bigint>, threshold array<double>, child array<bigint>, value array<double>, "
    "n_rows array<bigint>, gain array<double>"
)
PACKED_COLUMNS = "n_nodes bigint, packed binary"

# Number of values a task aggregates at a time, sized to keep the working set in the CPU cache.
VALUES_PER_STEP = 1 << 16

# A level with at least DENSE_ROWS rows, and enough to fill its histogram cells, is aggregated one feature at a time
# and searched in chunks of CELLS_PER_STEP cells.
DENSE_ROWS = 1 << 13
CELLS_PER_STEP = 1 << 14

# Limits for caching a level's histogram for the next: minimum rows per cell of a feature, and maximum total cells.
ROWS_PER_KEPT_CELL = 8
MAX_KEPT_CELLS = 1 << 17

# For small trees, one full scan per split is faster than per-row traversal, up to this many scanned bytes per row.
SWEPT_BYTES_PER_ROW = 512
SWEEP_OVERHEAD_BYTES = 1 << 15

# Gains below this fraction of the node's score are treated as rounding error.
RELATIVE_NOISE = 1e-12
TINY = np.finfo(float).tiny


def hash_keys(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Hash unsigned 64-bit keys using the SplitMix64 constants."""
    for salt in salts:
        keys = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        keys = keys ^ (keys >> np.uint64(31))
    return keys


def hash_to_uniform(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Map each key to a deterministic value in [0, 1), regardless of which task processes it."""
    return (hash_keys(keys, *salts) >> np.uint64(11)) * 2.0**-53


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at ``indices`` known to be in bounds. NumPy is faster in a mode that raises no bounds errors."""
    return values.take(indices, axis, mode="wrap")


class Tree(NamedTuple):
    """A binary decision tree stored as parallel arrays.

    Node i routes values <= ``threshold[i]`` to ``child[i]`` and the rest to ``child[i] + 1``; a leaf points to itself.
    ``value`` has one row per output. ``n_rows`` is the number of training rows in each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray | None = None
    gain: np.ndarray | None = None

    def step(
        self, columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Route ``rows`` one level down from their current ``nodes``. ``columns`` has one row per feature."""
        values = _take_unchecked(
            columns, _take_unchecked(self.feature, nodes) * columns.shape[1] + rows
        )
        return _take_unchecked(self.child, nodes) + (
            values > _take_unchecked(self.threshold, nodes)
        )

    def _swept(self, columns: np.ndarray) -> np.ndarray:
        """Find each row's leaf with one scan per split. Node IDs must fit in a byte, with parents before children."""
        nodes = np.zeros(columns.shape[1], np.uint8)
        for node in np.flatnonzero(self.child != np.arange(len(self.child))).tolist():
            offsets = (
                columns[self.feature[node]] > columns.dtype.type(self.threshold[node])
            ).view(np.uint8)
            offsets += int(self.child[node]) - node
            offsets *= (nodes == node).view(np.uint8)
            nodes += offsets
        return nodes

    def leaves(self, columns: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for each of ``rows`` (all rows by default)."""
        n_rows = columns.shape[1] if rows is None else len(rows)
        scan_bytes = (
            len(self.child)
            // 2
            * (columns.shape[1] * columns.itemsize + SWEEP_OVERHEAD_BYTES)
        )
        if (
            len(self.child) < 256
            and scan_bytes <= SWEPT_BYTES_PER_ROW * n_rows
            and columns.dtype in (np.uint8, float)
        ):
            return self._swept(columns)[slice(None) if rows is None else rows].astype(
                np.intp
            )
        indices = np.arange(n_rows)
        leaves = np.zeros(n_rows, np.intp)
        rows = indices if rows is None else rows
        nodes = leaves
        while len(rows):
            nodes, prev_nodes = self.step(columns, rows, nodes), nodes
            if 2 * np.count_nonzero(has_moved := nodes != prev_nodes) < len(rows):
                leaves[indices], active = nodes, np.flatnonzero(has_moved)
                indices = indices[active]
                rows = rows[active]
                nodes = nodes[active]
        return leaves

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf values for all rows, with shape (outputs, rows)."""
        return _take_unchecked(self.value, self.leaves(columns), axis=1)

    def unbinned(self, limits: np.ndarray) -> Tree:
        """Return the tree with its thresholds converted from bin indices to raw feature values."""
        bins = np.minimum(self.threshold, limits.shape[1] - 1).astype(np.intp)
        return self._replace(threshold=limits[self.feature, bins])

    def without_orphans(self) -> Tree:
        """Return the tree without the nodes that are unreachable from the root."""
        is_reachable = np.zeros(len(self.child), bool)
        level = np.zeros(1, np.intp)
        while len(level):
            is_reachable[level] = True
            left_children = self.child[level[self.child[level] != level]]
            level = np.concatenate([left_children, left_children + 1])
        reindexed = self._replace(child=(is_reachable.cumsum() - 1)[self.child])
        return Tree(*(values.compress(is_reachable, axis=-1) for values in reindexed))

    def to_record(self, **keys: int) -> dict:
        """Convert the tree to a record containing ``keys`` and the ``TREE_COLUMNS``."""
        return {**keys, **self._asdict(), "value": self.value.ravel()}

    def to_packed(self, **extra_fields: object) -> pa.RecordBatch:
        """Serialise the tree, without gains, to one row of ``extra_fields`` and the ``PACKED_COLUMNS``.

        This compressed format is for trees too large to store as plain arrays.
        """
        buffer = io.BytesIO()
        for values in self[:5]:
            np.save(buffer, values)
        record = {
            **extra_fields,
            "n_nodes": len(self.child),
            "packed": zlib.compress(buffer.getbuffer(), level=1),
        }
        return pa.RecordBatch.from_pylist([record])


def read_trees(table: pa.Table) -> Iterator[Tree]:
    """Deserialise trees from a table in packed or array format. Row counts and gains are optional."""
    if "packed" in table.column_names:
        for packed in table["packed"]:
            arrays = io.BytesIO(zlib.decompress(packed.as_buffer()))
            yield Tree(*(np.load(arrays) for _ in range(5)))
        return
    for arrays in zip(
        *(table[name].to_numpy() for name in Tree._fields if name in table.column_names)
    ):
        tree = Tree(*arrays)
        yield tree._replace(value=tree.value.reshape(-1, len(tree.child)))


class GradientBatch(NamedTuple):
    """The training ``rows`` of a ``bins`` matrix. ``terms`` holds a row of hessians followed by the gradient rows."""

    bins: np.ndarray
    rows: np.ndarray
    terms: np.ndarray


class Histogram(NamedTuple):
    """A sparse histogram whose non-empty ``cells`` are sorted by node, feature and bin.

    ``sums`` holds each cell's row count followed by its summed terms (hessian and gradients).
    """

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, terms: np.ndarray, size: int) -> Histogram:
        """Count entries and sum their ``terms`` per cell. All indices in ``cells`` must be below ``size``."""
        if size <= len(cells):
            return cls.from_dense(
                np.array(
                    [np.bincount(cells, term, size) for term in (None, *terms)], float
                )
            )
        is_occupied = np.zeros(size, bool)
        compact_indices = np.empty(size, np.int32)
        is_occupied[cells] = True
        occupied = np.flatnonzero(is_occupied)
        compact_indices[occupied] = np.arange(len(occupied), dtype=np.int32)
        cells = compact_indices.take(cells).astype(np.intp)
        return cls(
            occupied,
            np.array([np.bincount(cells, term) for term in (None, *terms)], float),
        )

    def plus(self, other: Histogram) -> Histogram:
        """Merge two histograms by summing matching cells."""
        cells = np.concatenate([self.cells, other.cells])
        merged = Histogram.of(
            cells, np.hstack([self.sums, other.sums]), cells.max() + 1
        )
        return Histogram(merged.cells, merged.sums[1:])

    def to_dense(self, n_nodes: int, n_splits: int) -> np.ndarray:
        """Return a dense array of sums indexed by term, node and candidate split, with zeros in empty cells."""
        dense = np.zeros((len(self.sums), n_nodes * n_splits))
        for dense_row, sums in zip(dense, self.sums):
            dense_row[self.cells] = sums
        return dense.reshape(-1, n_nodes, n_splits)

    @classmethod
    def from_dense(cls, dense: np.ndarray) -> Histogram:
        """Build a sparse histogram from a dense array; the inverse of :meth:`to_dense`."""
        occupied = np.flatnonzero(dense[0] != 0)
        return cls(occupied, dense.reshape(len(dense), -1).take(occupied, axis=1))


class Splits(NamedTuple):
    """The best split so far for each open node, with the sums for its ``left`` child and the ``whole`` node.

    Splits are ranked by ``merit``: the gain plus any noise. Symmetric trees use the total gain of the level.
    """

    merit: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    whole: np.ndarray

    def or_better(self, other: Splits) -> Splits:
        """Select the higher-ranked split for each node, preferring ``self`` on ties."""
        return Splits(
            *(
                np.where(other.merit > self.merit, new, current)
                for current, new in zip(self, other)
            )
        )


class SplitSearchResult(NamedTuple):
    """The best ``splits`` for a feature chunk. ``kept`` holds its dense histogram if cached for the next level."""

    splits: Splits
    kept: np.ndarray | None


class TreeConstraints(NamedTuple):
    """Growth limits and regularisation settings for a tree.

    Each split considers ``n_drawn`` features, sampled ``per_node`` or per level. With ``by_class``, the gradients are
    per-class weights, so pure nodes have no possible gain and are skipped.
    """

    n_bins: int
    max_depth: int
    min_leaf: int
    n_drawn: int
    per_node: bool = False
    max_leaves: int | None = None
    min_gain: float = 0.0
    penalty: float = 0.0
    step_penalty: float = 0.0
    min_split: int = 2
    growth: str = BY_LEVEL
    noise: float = 0.0
    by_class: bool = False

    def penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return node gradients and hessians after L1 and L2 regularisation. Their ratio is the Newton step."""
        gradients = (
            sums[2:] - sums[2:].clip(-self.step_penalty, self.step_penalty)
            if self.step_penalty
            else sums[2:]
        )
        return gradients, sums[1] + (self.penalty or TINY)

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Score each node by the loss reduction from a Newton step."""
        gradients, hessian = self.penalised(sums)
        return reduce(np.add, map(np.square, gradients)) / hessian

    def joint_score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the combined score of each split's children, or 0 if either has fewer than ``min_leaf`` rows."""
        return (self.score(left) + self.score(right)) * (
            np.minimum(left[0], right[0]) >= self.min_leaf
        )

    def gain(self, joint_score: np.ndarray, parent_sums: np.ndarray) -> np.ndarray:
        """Return each split's gain over the unsplit node, or 0 if the split violates the constraints."""
        gain = joint_score - self.score(parent_sums)
        exceeds_min_gain = gain > np.maximum(
            self.min_gain, RELATIVE_NOISE * joint_score
        )
        return np.where(
            exceeds_min_gain & (parent_sums[0] >= self.min_split), gain, 0.0
        )


class TreeBuilder:
    """Builds a tree over randomly ordered ``features``, splitting all ``open`` (frontier) nodes together.

    Feature sampling depends only on the seed and the node's path, so a subtree is the same whichever task builds it.
    When levels share candidate features, only the ``smaller`` sibling is aggregated. The ``larger`` one is derived by
    histogram subtraction (parent minus smaller sibling), which loses no precision because all sums are exact.
    """

    def __init__(
        self, rules: TreeConstraints, features: np.ndarray, outputs: int, seed: int
    ):
        self.rules, self.features = rules, features
        self.tree = Tree(
            np.zeros(1, np.intp),
            np.full(1, np.inf),
            np.zeros(1, np.intp),
            None,
            None,
            np.zeros(1),
        )
        self.sums = np.zeros((2 + outputs, 1))
        self.depths = np.zeros(1, int)
        self.seeds = np.array([seed], np.uint64)
        self.open = np.zeros(1, np.intp)
        self.smaller, self.larger, self._parents = self.open[:0], self.open[:0], None

    def _first_drawn(self) -> np.ndarray:
        """Return the sample's start offset in ``features``: one per open node, or one shared by all."""
        seeds = (
            self.seeds[self.open]
            if self.rules.per_node
            else hash_keys(self.seeds[:1], int(self.depths[-1]))
        )
        return (seeds % np.uint64(len(self.features))).astype(np.intp)

    def _drawn(self) -> np.ndarray:
        """Return the sampled candidate features: one row per open node, or one shared by all."""
        return self.features.take(
            self._first_drawn()[:, None] + np.arange(self.rules.n_drawn), mode="wrap"
        )

    def features_read(self) -> set[int]:
        """Return the features needed to route rows to the open nodes and to evaluate their candidate splits."""
        return {*self.tree.feature.tolist(), *self._drawn().ravel().tolist()}

    def slots(self) -> np.ndarray:
        """Return each node's index in ``open``, or -1 if its rows do not need to be aggregated."""
        slots = np.full(len(self.depths), -1)
        slots[self.open] = np.arange(len(self.open))
        slots[self.open[self.larger]] = -1
        return slots

    def take_parents(self) -> np.ndarray | None:
        """Pop the parent histograms used by :meth:`examine`, so they are not serialised to aggregation tasks."""
        parents, self._parents = self._parents, None
        return parents

    def _keeps_histogram(self) -> bool:
        rules = self.rules
        n_cells = len(self.open) * self.rules.n_bins
        if (
            rules.per_node
            or rules.n_drawn < len(self.features)
            or self.depths[-1] + 1 >= rules.max_depth
        ):
            return False
        has_enough_rows = (
            len(self.depths) == 1
            or self.sums[0, self.open].sum() >= ROWS_PER_KEPT_CELL * n_cells
        )
        return has_enough_rows and n_cells * rules.n_drawn <= MAX_KEPT_CELLS

    def counted(self) -> np.ndarray:
        """Return the indices in ``open`` of the nodes whose rows are aggregated directly."""
        return np.delete(np.arange(len(self.open)), self.larger)

    def is_dense(self, n_rows: int) -> bool:
        """Return whether there are enough rows to aggregate for :meth:`dense_histograms` to be efficient."""
        return n_rows >= max(DENSE_ROWS, len(self.open) * self.rules.n_bins)

    def _to_count(
        self, batch: GradientBatch, nodes: np.ndarray
    ) -> tuple[GradientBatch, np.ndarray]:
        """Filter the batch to rows whose ``nodes`` need aggregating, and return it with their slots."""
        slots = _take_unchecked(self.slots(), nodes)
        if len(active := np.flatnonzero(slots >= 0)) == len(slots):
            return batch, slots
        return GradientBatch(
            batch.bins,
            _take_unchecked(batch.rows, active),
            _take_unchecked(batch.terms, active, axis=1),
        ), _take_unchecked(slots, active)

    def _dense_sums(
        self, batch: GradientBatch, slots: np.ndarray
    ) -> Iterator[np.ndarray]:
        (bins, rows, terms), active_slots = batch, self.counted()
        is_full_scan = len(rows) == bins.shape[1] and (rows[1:] > rows[:-1]).all()

        def gather_bins(features: np.ndarray) -> np.ndarray:
            if len(features) > 1:
                return _take_unchecked(
                    bins, _take_unchecked(features * bins.shape[1], slots) + rows
                )
            return (
                bins[features[0]]
                if is_full_scan
                else _take_unchecked(bins[features[0]], rows)
            )

        indices = (
            _take_unchecked(active_slots.searchsorted(np.arange(len(self.open))), slots)
            if len(self.larger)
            else slots
        )
        return dense_sums(
            map(gather_bins, self._drawn().T),
            indices,
            terms,
            len(active_slots),
            self.rules.n_bins,
        )

    def dense_histograms(self, batch: GradientBatch, nodes: np.ndarray) -> np.ndarray:
        """Aggregate the rows in ``nodes`` into sums indexed by term, :meth:`counted` node and candidate split."""
        return np.concatenate(
            list(self._dense_sums(*self._to_count(batch, nodes))), axis=2
        )

    def histograms(
        self, batch: GradientBatch, nodes: np.ndarray, width: int
    ) -> Iterator[tuple[int, Histogram]]:
        """Yield (start offset, histogram) per chunk of ``width`` candidate features for the rows in ``nodes``."""
        batch, slots = self._to_count(batch, nodes)
        if self.is_dense(len(slots)):
            for chunk_index, sums in enumerate(
                batched(self._dense_sums(batch, slots), width)
            ):
                dense = np.zeros(
                    (len(sums[0]), len(self.open), len(sums) * self.rules.n_bins)
                )
                dense[:, self.counted()] = np.concatenate(sums, axis=2)
                yield chunk_index * width, Histogram.from_dense(dense)
        elif len(slots):
            yield from self._sparse_histograms(batch, slots, width)

    def _sparse_histograms(
        self, batch: GradientBatch, slots: np.ndarray, width: int
    ) -> Iterator[tuple[int, Histogram]]:
        rows = batch.rows
        terms = batch.terms
        sampled_features = self._drawn()
        n_bins = self.rules.n_bins
        offsets = ()
        # Unit hessians sum to the row counts, which are computed anyway.
        is_unweighted = bool((terms[0] == 1).all())
        terms = np.tile(terms[is_unweighted:], min(width, sampled_features.shape[1]))
        for first in range(0, sampled_features.shape[1], width):
            features = sampled_features[:, first : first + width].T
            if self.rules.per_node:
                bins = _take_unchecked(
                    batch.bins,
                    _take_unchecked(features * batch.bins.shape[1], slots, axis=1)
                    + rows,
                )
            else:
                bins = _take_unchecked(batch.bins[features[:, 0]], rows, axis=1)
            if len(offsets) != len(features):
                offsets = (
                    slots * (len(features) * n_bins)
                    + n_bins * np.arange(len(features))[:, None]
                )
            n_cells = len(self.open) * len(features) * n_bins
            cells, sums = Histogram.of(
                (offsets + bins).ravel(), terms[:, : bins.size], n_cells
            )
            yield first, Histogram(
                cells, np.concatenate([sums[:1], sums]) if is_unweighted else sums
            )

    def _noise(self, nodes: np.ndarray | int, split_ids: np.ndarray) -> np.ndarray:
        """Return the gain noise for ``split_ids``, which are numbered by candidate feature and bin."""
        keys = (nodes * self.rules.n_drawn * self.rules.n_bins + split_ids).astype(
            np.uint64
        )
        return -self.rules.noise * np.log1p(-hash_to_uniform(keys, int(self.seeds[0])))

    def _common_split(self, first: int, width: int, histogram: Histogram) -> Splits:
        """Find the single split with the highest total gain across all open nodes."""
        rules = self.rules
        n_nodes = len(self.open)
        n_splits = width * self.rules.n_bins
        left = (
            histogram.to_dense(n_nodes, n_splits)
            .reshape(-1, rules.n_bins)
            .cumsum(axis=1)
            .reshape(-1, n_nodes, n_splits)
        )
        totals = left[:, :, -1:]
        gains = rules.gain(rules.joint_score(left, totals - left), totals).sum(axis=0)
        gains += (gains > 0) * self._noise(
            len(self.depths), first * rules.n_bins + np.arange(n_splits)
        )
        best = gains.argmax()
        split = (
            gains[best],
            self._drawn()[0, first + best // rules.n_bins],
            best % rules.n_bins,
        )
        return Splits(
            *(np.full(n_nodes, value) for value in split),
            left[:, :, best].copy(),
            totals[:, :, 0].copy(),
        )

    def best_splits(self, first: int, width: int, histogram: Histogram) -> Splits:
        """Find each open node's best split in a :meth:`histograms` chunk that has been merged over all rows."""
        (cells, sums), rules = histogram, self.rules
        width = min(width, rules.n_drawn - first)
        if rules.growth == SYMMETRIC:
            return self._common_split(first, width, histogram)
        bounds = cells.searchsorted(
            rules.n_bins * np.arange(len(self.open) * width + 1)
        )
        totals = np.add.reduceat(sums, bounds[:-1], axis=1)
        left = sums.copy()
        left[:, bounds[1:-1]] -= totals[:, :-1]
        left.cumsum(axis=1, out=left)
        right = totals.repeat(bounds[1:] - bounds[:-1], axis=1)
        right -= left
        scores = rules.joint_score(left, right)

        starts = bounds[:-1:width]
        parent_sums = totals[:, ::width]
        if rules.noise:
            slots, split_ids = np.divmod(cells, width * rules.n_bins)
            is_valid = rules.gain(scores, parent_sums[:, slots]) > 0
            scores += is_valid * self._noise(
                self.open[slots], first * rules.n_bins + split_ids
            )
        max_scores = np.maximum.reduceat(scores, starts)
        max_indices = np.flatnonzero(
            scores == max_scores.repeat(bounds[width::width] - starts)
        )
        best = max_indices[max_indices.searchsorted(starts)]
        feature = self.features.take(
            self._first_drawn() + first + cells[best] // rules.n_bins % width,
            mode="wrap",
        )
        # Put the threshold midway between occupied bins, dividing the empty bins between the two children.
        threshold = (
            (cells[best] + cells.take(best + 1, mode="clip") - 1) // 2 % rules.n_bins
        )
        return Splits(
            rules.gain(max_scores, parent_sums),
            feature,
            threshold,
            left[:, best],
            parent_sums,
        )

    def examine(
        self, first: int, width: int, histogram: Histogram, parents: np.ndarray | None
    ) -> SplitSearchResult:
        """Fill in the larger siblings by subtraction from ``parents``, then search for the best splits.

        ``histogram`` is a :meth:`histograms` chunk that has been merged over all rows.
        """
        n_bins = self.rules.n_bins
        should_cache = self._keeps_histogram()
        dense = None
        if should_cache or len(self.larger):
            dense = histogram.to_dense(
                len(self.open), min(width, self.rules.n_drawn - first) * n_bins
            )
        if len(self.larger):
            dense[:, self.larger] = (
                parents[:, :, first * n_bins : (first + width) * n_bins]
                - dense[:, self.smaller]
            )
            histogram = Histogram.from_dense(dense)
        return SplitSearchResult(
            self.best_splits(first, width, histogram), dense if should_cache else None
        )

    def split(self, results: Iterable[SplitSearchResult]) -> None:
        """Apply the best splits in ``results`` to the open nodes, then open the children that can be split further."""
        if not (results := list(results)):
            self.open = self.open[:0]
            return
        (candidates, cached_histograms), sampled_features = (
            zip(*results),
            self._drawn()[0],
        )
        best = reduce(Splits.or_better, candidates)
        n_nodes = len(self.depths)
        tree = self.tree
        rules = self.rules
        gain = best.merit
        if rules.noise or rules.growth == SYMMETRIC:
            gain = rules.gain(
                rules.joint_score(best.left, best.whole - best.left), best.whole
            )
        max_splits = (
            None
            if rules.max_leaves is None or rules.growth == BEST_FIRST
            else rules.max_leaves - (n_nodes + 1) // 2
        )
        chosen = np.sort(
            np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)][:max_splits]
        )
        parents = self.open[chosen]
        children = np.arange(n_nodes, n_nodes + 2 * len(chosen))
        self.sums[:, self.open] = best.whole
        tree.feature[parents], tree.threshold[parents] = (
            best.feature[chosen],
            best.threshold[chosen],
        )
        tree.child[parents], tree.gain[parents] = children[::2], gain[chosen]

        def append_children(
            old: np.ndarray, left: np.ndarray | float, right: np.ndarray | float
        ) -> np.ndarray:
            new = np.empty((*old.shape[:-1], n_nodes + len(children)), old.dtype)
            new[..., :n_nodes], new[..., n_nodes::2], new[..., n_nodes + 1 :: 2] = (
                old,
                left,
                right,
            )
            return new

        self.tree = tree._replace(
            feature=append_children(tree.feature, 0, 0),
            threshold=append_children(tree.threshold, np.inf, np.inf),
            child=np.concatenate([tree.child, children]),
            gain=append_children(tree.gain, 0, 0),
        )
        self.sums = append_children(
            self.sums, best.left[:, chosen], (best.whole - best.left)[:, chosen]
        )
        self.depths = append_children(self.depths, *[self.depths[parents] + 1] * 2)
        if rules.per_node:
            self.seeds = append_children(
                self.seeds, *(hash_keys(self.seeds[parents], side) for side in range(2))
            )
        self._open_next(children[:0] if len(chosen) == max_splits else children)
        if rules.growth == BEST_FIRST and len(self.depths) > 2 * (
            rules.max_leaves or np.inf
        ):
            self._keep_best_first()
        self.smaller = self.larger = children[:0]
        if cached_histograms[0] is not None:
            self._pair_up(
                children.reshape(-1, 2),
                np.concatenate(cached_histograms, axis=2)[:, chosen],
                sampled_features,
            )

    def _pair_up(
        self, siblings: np.ndarray, parents: np.ndarray, parent_features: np.ndarray
    ) -> None:
        """Set up histogram subtraction for the pairs of ``siblings`` that are both open.

        The ``parents`` histograms are ordered by ``parent_features`` and are realigned to this level's feature order.
        """
        slots = self.slots()[
            np.take_along_axis(siblings, self.sums[0, siblings].argsort(axis=1), axis=1)
        ]
        both_open = (slots >= 0).all(axis=1)
        shift = (
            np.flatnonzero(parent_features == self._drawn()[0, 0])[0]
            * self.rules.n_bins
        )
        self.smaller, self.larger = slots[both_open].T
        self._parents = np.roll(parents[:, both_open], -shift, axis=2)

    def _open_next(self, nodes: np.ndarray) -> None:
        """Open the new ``nodes`` that can be split. In symmetric trees, unsplit nodes carry over to the next level."""
        rules = self.rules
        if rules.growth == SYMMETRIC and len(nodes):
            unsplit_nodes = self.open[self.tree.child[self.open] == self.open]
            self.depths[unsplit_nodes] += 1
            nodes = np.concatenate([unsplit_nodes, nodes])
        is_splittable = self.sums[0, nodes] >= max(2 * rules.min_leaf, rules.min_split)
        if rules.by_class:
            is_splittable &= np.count_nonzero(self.sums[2:, nodes], axis=0) > 1
        self.open = nodes[is_splittable & (self.depths[nodes] < rules.max_depth)]

    def _keep_best_first(self) -> None:
        """Prune the splits that best-first (leaf-wise) growth would not make before reaching ``max_leaves``.

        Deeper splits can only move a split later in that order, so a pruned split is never needed again. The result is
        exactly the best-first tree, built with one pass per level instead of one per leaf.
        """
        tree = self.tree
        gains = self.tree.gain.tolist()
        left_children = self.tree.child.tolist()
        heap = [(-gains[0], 0)]
        while len(heap) < self.rules.max_leaves and heap[0][0] < 0:
            left = left_children[heap[0][1]]
            heapreplace(heap, (-gains[left], left))
            heappush(heap, (-gains[left + 1], left + 1))
        leaves = np.array([node for _, node in heap])
        (
            tree.feature[leaves],
            tree.threshold[leaves],
            tree.child[leaves],
            tree.gain[leaves],
        ) = (0, np.inf, leaves, 0)
        self.open = self.open[np.isin(self.open, leaves)]

    def grow(self, batch: GradientBatch) -> None:
        """Grow the tree until no open nodes remain. ``batch`` must contain all rows of the open nodes."""
        nodes = self.tree.leaves(batch.bins, batch.rows)
        while len(self.open):
            dense_cells = (
                len(self.open) * self.rules.n_bins
                if self.rules.growth == SYMMETRIC
                else 1
            )
            n_active_rows = int(self.sums[0, self.slots() >= 0].sum()) or len(nodes)
            width, parents = (
                max(1, VALUES_PER_STEP // max(dense_cells, n_active_rows)),
                self.take_parents(),
            )
            if self.is_dense(n_active_rows):
                width = max(1, CELLS_PER_STEP // (len(self.open) * self.rules.n_bins))
            self.split(
                self.examine(first, width, hist, parents)
                for first, hist in self.histograms(batch, nodes, width)
            )
            if len(self.open):
                batch, nodes = self._still_open(
                    batch, self.tree.step(batch.bins, batch.rows, nodes)
                )

    def _still_open(
        self, batch: GradientBatch, nodes: np.ndarray
    ) -> tuple[GradientBatch, np.ndarray]:
        """Drop the rows that have reached a final leaf once they make up more than half of the batch."""
        if 2 * self.sums[0, self.open].sum() >= len(nodes):
            return batch, nodes
        active = np.flatnonzero(np.isin(nodes, self.open, kind="table"))
        return (
            GradientBatch(
                batch.bins, batch.rows[active], batch.terms.take(active, axis=1)
            ),
            nodes[active],
        )

    def finished(self, learning_rate: float = 1.0) -> Tree:
        """Return the final tree, with each node's value set to its Newton step scaled by ``learning_rate``."""
        gradients, hessian = self.rules.penalised(self.sums)
        tree = self.tree._replace(
            value=learning_rate * gradients / hessian,
            n_rows=self.sums[0].astype(np.int64),
        )
        return tree.without_orphans() if self.rules.growth == BEST_FIRST else tree


def make_leaf_tree(value: Sequence[float], n_rows: int) -> Tree:
    """Create a tree consisting of a single leaf."""
    root = np.zeros(1, np.intp)
    return Tree(
        root,
        np.full(1, np.inf),
        root,
        np.array(value, float)[:, None],
        np.array([n_rows]),
        np.zeros(1),
    )

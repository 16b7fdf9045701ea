"""Distributed Newton boosting that trains several fits at once, choosing every split and leaf value from all rows.

Each pass over the binned blocks aggregates the gradient histograms for one level of every fit's current tree, so trials
and folds share Spark jobs. After a run of passes, the finished trees are evaluated and added to the margins, which are
cached with the bins and checkpointed periodically. Rows that no fit trains on are cached separately and skipped by the
histogram passes.

Each pass costs a Spark job regardless of row count, so when the binned data is small, each fit gets a copy and runs the
same algorithm in a single task. Sums are exact and sampling is based on hashes of the row keys, so the trees are
bit-identical in both modes and for any number of partitions.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.models.blocks import (
    BINS,
    CACHED_BLOCK_BYTES,
    TASK_BLOCK_SCHEMA,
    IGNORE,
    LEARN,
    PREDICT,
    ROW_ID,
    VALIDATE,
    Block,
    FitPlan,
    FitSpec,
    blocks_to_rdd,
    blocks_to_dataframe,
    coalesce_blocks,
    coalesce_partitions,
    in_own_tasks,
    pack_blocks,
    read_blocks,
    row_bytes,
    task_bytes,
)
from featuremill.models.histograms import FAN_IN, GradientBatchFn, split_level
from featuremill.models.sampling import sample_rows, row_random_values, row_weights
from featuremill.models.settings import UNIFORM, BoostingSettings, best_score_index
from featuremill.models.tree_growth import (
    TREE_COLUMNS,
    GradientBatch,
    TreeConstraints,
    TreeBuilder,
    Tree,
    read_trees,
    make_leaf_tree,
)
from featuremill.operators.matrices import batch_infer, from_matrix
from featuremill.operators.rank_summaries import SortedScores, exact_aucs
from featuremill.runtime import checkpoint
from featuremill.sources.tables import create_local_dataframe

# Longer runs rewrite the cached margins less often, but every pass has to reapply the trees of the current run.
PASSES_PER_RUN = 64

# Maximum number of runs to recompute when a cached partition is lost.
RUNS_PER_CHECKPOINT = 8

PREDICTION_SCHEMA = f"fit bigint, {ROW_ID} bigint, votes array<double>"


def _probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert a row of log-odds, or one row of logits per class, to one row of probabilities per class."""
    logits = (
        margins if len(margins) > 1 else np.vstack([np.zeros_like(margins), margins])
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / sum(exp_logits)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute only the positive-class probability, bit-identical to the second row of :func:`_probabilities`."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    return np.maximum(exp_neg_abs, log_odds > 0) / (1 + exp_neg_abs)


def _count_outputs(goal: FitSpec) -> int:
    return len(goal.class_weights) if len(goal.class_weights) > 2 else 1


@dataclass(frozen=True)
class Booster:
    """A base-score leaf (``start``) and trees whose outputs sum to a prediction, log-odds, or one logit per class."""

    start: Tree
    trees: Sequence[Tree]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Sum the predictions of all trees for a matrix of feature vectors, returning one row per output."""
        columns = np.ascontiguousarray(rows.T)
        return sum(tree.predict(columns) for tree in (self.start, *self.trees))

    def score(self, vectors: Column, as_probabilities: bool = False) -> Column:
        """Return an array column with each vector's margins or class probabilities."""
        transform = _probabilities if as_probabilities else np.asarray
        return batch_infer(
            vectors, lambda: lambda rows: transform(self.margins(rows)).T
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per ``tree_no``; tree 0 is the base-score leaf."""
        rows = [
            tree.to_record(tree_no=i)
            for i, tree in enumerate([self.start, *self.trees])
        ]
        return create_local_dataframe(
            spark, rows, f"tree_no bigint, {TREE_COLUMNS}"
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> Booster:
        """Load a booster from a DataFrame produced by :meth:`to_table`."""
        base_tree, *trees = read_trees(table.toArrow().sort_by("tree_no"))
        return cls(base_tree, trees)


class BlockMargins:
    """One fit's view of a block, used to build gradient batches over the given ``features`` (all by default).

    Adding a tree updates the block's margins in place.
    """

    def __init__(
        self,
        block: Block,
        fit: int,
        goal: FitSpec,
        trees: Sequence[Tree] = (),
        features: Iterable[int] | None = None,
    ):
        self.goal = goal
        self.block = block
        self.bins = goal.own_bins(block.columns, features)
        self.values = block.margins[fit, : _count_outputs(goal)]
        self.rows = {
            role: np.flatnonzero(block.roles[fit] == role)
            for role in (LEARN, VALIDATE, PREDICT)
        }
        self.labels = block.labels[fit].astype(np.intp if goal.class_weights else float)
        for tree in trees:
            self.add(tree)

    def add(self, tree: Tree) -> None:
        """Add a finished tree's predictions to the margins."""
        self.values += self.goal.over_shared_bins(tree).predict(self.block.columns)

    def _terms(self, rows: np.ndarray) -> np.ndarray:
        labels = self.labels[rows]
        margins = self.values.take(rows, axis=1)
        if not self.goal.class_weights:
            return np.vstack([np.ones(len(rows)), labels - margins])
        if len(margins) == 1:
            prob = _logistic(margins[0])
            return np.array([prob * (1 - prob), labels - prob]) * np.take(
                self.goal.class_weights, labels
            )
        probs = _probabilities(margins)
        residuals = (labels == np.arange(len(probs))[:, None]) - probs
        terms = np.vstack([sum(probs * (1 - probs)), residuals])
        return terms * np.take(self.goal.class_weights, labels)

    def lesson(self, tree_no: int, is_drawn: bool = False) -> GradientBatch:
        """Return the rows sampled for a tree, with their Hessians and per-output negative gradients.

        Set ``is_drawn`` if uniform sampling for this tree has already been applied to the block.
        """
        spec = self.goal
        settings = self.goal.settings
        rows = self.rows[LEARN]
        if not is_drawn:
            rows = sample_rows(settings, self.block.draws, rows, tree_no)
        terms = self._terms(rows)
        if settings.sampling != UNIFORM:
            errors = sum(np.abs(terms[1:])) * spec.n_rows / (spec.magnitude or 1)
            weights = row_weights(
                settings,
                row_random_values(settings, self.block.draws[rows], tree_no),
                errors,
            )
            rows = rows[weights > 0]
            terms = (terms * weights).compress(weights > 0, axis=1)
        # For regression, the Hessians are the sample weights, which are quantized separately.
        terms_to_round = slice(0 if spec.class_weights else 1, None)
        terms[terms_to_round] = spec.rounded(terms[terms_to_round])
        return GradientBatch(self.bins, rows, terms)

    def loss_sums(self) -> np.ndarray:
        """Return the total loss (squared error or log loss) and total weight for training, then validation rows."""
        sums = []
        for rows in (self.rows[LEARN], self.rows[VALIDATE]):
            labels = self.labels[rows]
            margins = self.values.take(rows, axis=1)
            if self.goal.class_weights:
                weights = np.take(self.goal.class_weights, labels)
                log_loss = -np.log(
                    np.maximum(
                        _probabilities(margins)[labels, np.arange(len(rows))], 1e-15
                    )
                )
                sums.append([(weights * log_loss).sum(), weights.sum()])
            else:
                sums.append([np.square(labels - margins).sum(), len(rows)])
        return np.array(sums)

    def cases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return validation scores and boolean labels: for the positive class if binary, otherwise one-vs-rest."""
        probs = _probabilities(self.values.take(self.rows[VALIDATE], axis=1))
        one_hot = self.labels[self.rows[VALIDATE]] == np.arange(len(probs))[:, None]
        return probs[-len(self.values) :].ravel(), one_hot[-len(self.values) :].ravel()

    def predictions(self, fit: int) -> pa.RecordBatch:
        """Return predictions for the held-out rows as a batch matching ``PREDICTION_SCHEMA``."""
        rows = self.rows[PREDICT]
        probs = from_matrix(_probabilities(self.values.take(rows, axis=1)).T)
        return pa.record_batch(
            {
                "fit": np.full(len(rows), fit),
                ROW_ID: self.block.ids[rows],
                "votes": probs,
            }
        )


@dataclass
class TrainingHistory:
    """A fit's learning ``curve`` (one record per tree), the index of the ``best`` tree, and optionally the trees."""

    settings: BoostingSettings
    keeps_trees: bool
    curve: list[dict] = field(default_factory=list)
    trees: list[Tree] = field(default_factory=list)
    best: int = 0

    @property
    def wanted(self) -> int:
        """The number of trees left to grow if none of them improves on the best score."""
        return min(self.settings.n_trees, self.best + 1 + self.settings.patience) - len(
            self.curve
        )

    def record(self, tree: Tree, loss_sums: np.ndarray, auc: float | None) -> None:
        """Record the next tree and its metrics. Without validation rows, the latest tree counts as the best."""
        train_loss, valid_loss = (
            float(loss / weight) if weight else None for loss, weight in loss_sums
        )
        self.curve.append(
            {"train_loss": train_loss, "valid_loss": valid_loss, "valid_auc": auc}
        )
        self.trees += [tree] * self.keeps_trees
        by_auc = self.settings.stop_by_auc
        scores = [
            self.curve[index]["valid_auc" if by_auc else "valid_loss"]
            for index in (self.best, -1)
        ]
        if valid_loss is None or best_score_index(scores, by_auc):
            self.best = len(self.curve) - 1

    def outcome(self) -> tuple[list[tuple], list[dict]]:
        """Return the trees up to and including the best as plain tuples, and the learning curve with tree numbers."""
        curve = [
            {"tree_no": i + 1, **record, "is_best": i == self.best}
            for i, record in enumerate(self.curve)
        ]
        return list(map(tuple, self.trees[: self.best + 1])), curve


def _create_tree_builder(goal: FitSpec, tree_no: int) -> TreeBuilder:
    settings = goal.settings
    n_features = len(goal.lookup)
    rng = np.random.default_rng([settings.seed, tree_no])
    features = rng.permutation(n_features)[
        : math.ceil(settings.feature_share * n_features)
    ]
    constraints = TreeConstraints(
        settings.n_bins,
        settings.max_depth,
        settings.min_leaf,
        n_drawn=math.ceil(settings.level_share * len(features)),
        max_leaves=settings.max_leaves,
        min_gain=settings.min_gain,
        penalty=settings.leaf_penalty,
        step_penalty=settings.step_penalty,
        growth=settings.growth,
        noise=settings.split_noise * math.exp(-settings.learning_rate * tree_no),
    )
    return TreeBuilder(
        constraints, features, _count_outputs(goal), rng.integers(1 << 63)
    )


def _boost_in_tasks(
    blocks: DataFrame,
    specs: Sequence[FitSpec],
    keeps_trees: bool,
    result_fn: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Train each fit in a single task on a copy of its rows, returning ``result_fn(fit, margins, history)``."""

    def replicate_per_fit(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            for fit, roles in enumerate(block.roles):
                yield block.take(np.flatnonzero(roles != IGNORE), fit).to_batch(
                    task=fit
                )

    def boost(fit: int, block: Block) -> Iterator[pa.RecordBatch]:
        spec, settings = specs[fit], specs[fit].settings
        margins = BlockMargins(block.take(block.ids.argsort()), 0, spec)
        history = TrainingHistory(settings, keeps_trees)
        while history.wanted:
            builder = _create_tree_builder(spec, len(history.curve))
            builder.grow(margins.lesson(len(history.curve)))
            margins.add(tree := builder.finished(settings.learning_rate))
            auc = (
                SortedScores.of(*margins.cases()).auc()
                if settings.stop_by_auc
                else None
            )
            history.record(tree, margins.loss_sums(), auc)
        yield result_fn(fit, margins, history)

    return in_own_tasks(
        blocks.mapInArrow(replicate_per_fit, TASK_BLOCK_SCHEMA),
        len(specs),
        boost,
        schema,
    )


class Run(NamedTuple):
    """A fit's ``trees`` that are not yet applied to the cached margins, starting at tree number ``first``."""

    goal: FitSpec
    first: int
    trees: list[Tree]

    def features_read(self) -> set[int]:
        """Return the features that the trees split on."""
        return {feature for tree in self.trees for feature in tree.feature.tolist()}


def _iter_gradient_batches(
    runs: Mapping[int, Run], builders: Mapping[int, TreeBuilder], block: Block
) -> Iterator[tuple[int, GradientBatch]]:
    """Yield gradients for the rows that each fit's next level needs, reapplying the run's trees to those rows only."""
    for fit, run in runs.items():
        spec = run.goal
        builder = builders[fit]
        tree_no = run.first + len(run.trees)
        nodes = spec.over_shared_bins(builder.tree).leaves(block.columns)
        rows = np.flatnonzero(
            (block.roles[fit] == LEARN) & (builder.slots() >= 0).take(nodes)
        )
        features = run.features_read() | builder.features_read()
        rows = sample_rows(spec.settings, block.draws, rows, tree_no)
        subset = (
            block.take(rows, fit, features)
            if len(rows) < len(block.ids)
            else block.for_fit(fit)
        )
        yield fit, BlockMargins(
            subset, 0, spec, run.trees, builder.features_read()
        ).lesson(tree_no, is_drawn=True)


def _make_gradient_batch_fn(
    specs: Broadcast, runs: Mapping[int, Run], builders: Mapping[int, TreeBuilder]
) -> GradientBatchFn:
    """Wrap :func:`_iter_gradient_batches` in a closure that reads the fit specs from a broadcast variable.

    The specs are kept out of the closure because their bin lookup tables are larger than everything else a pass sends.
    """
    run_states = {fit: (run.first, run.trees) for fit, run in runs.items()}
    return lambda block: _iter_gradient_batches(
        {fit: Run(specs.value[fit], *state) for fit, state in run_states.items()},
        builders,
        block,
    )


def _iter_staged_margins(
    runs: Mapping[int, Run], blocks: Iterable[Block]
) -> Iterator[tuple[int, BlockMargins]]:
    """Yield each block's margins after each tree of each run, with a key identifying the fit and tree."""
    for block in blocks:
        keys = count()
        for fit, run in runs.items():
            margins = BlockMargins(block, fit, run.goal, features=())
            for tree in run.trees:
                margins.add(tree)
                yield next(keys), margins


def _compute_validation_aucs(
    spark: SparkSession, pieces: RDD[Block], runs: Mapping[int, Run]
) -> dict[int, float | None]:
    """Compute the validation AUC for each key yielded by :func:`_iter_staged_margins`."""

    def filter_validation_rows(block: Block) -> Iterator[Block]:
        if len(rows := np.flatnonzero((block.roles == VALIDATE).any(axis=0))):
            yield Block(*(array.take(rows, axis=-1) for array in block))

    def iter_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return (
            (key, *margins.cases())
            for key, margins in _iter_staged_margins(runs, read_blocks(batches))
        )

    return (
        exact_aucs(
            blocks_to_dataframe(spark, pieces.flatMap(filter_validation_rows)),
            iter_scores,
        )
        if runs
        else {}
    )


def _record_metrics(
    spark: SparkSession,
    pieces: RDD[Block],
    runs: Mapping[int, Run],
    progress: Sequence[TrainingHistory],
) -> None:
    stages = [(fit, tree) for fit, run in runs.items() for tree in run.trees]
    auc_runs = {fit: run for fit, run in runs.items() if run.goal.settings.stop_by_auc}

    def sum_losses(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((len(stages), 2, 2))
        for key, margins in _iter_staged_margins(runs, coalesce_blocks(partition)):
            sums[key] += margins.loss_sums()
        yield sums

    partial_sums = pieces.mapPartitions(sum_losses)
    losses = (
        partial_sums.reduce(np.add)
        if pieces.getNumPartitions() <= FAN_IN
        else partial_sums.treeReduce(np.add)
    )
    aucs = _compute_validation_aucs(spark, pieces, auc_runs)
    keys = count()
    for (fit, tree), sums in zip(stages, losses):
        progress[fit].record(
            tree, sums, aucs.get(next(keys)) if fit in auc_runs else None
        )


def _update_margins(
    runs: Mapping[int, Run], pieces: Iterator[Block]
) -> Iterator[Block]:
    for block in coalesce_blocks(pieces):
        for fit, run in runs.items():
            BlockMargins(block, fit, run.goal, run.trees, features=())
        yield from block.pieces(CACHED_BLOCK_BYTES)


def _remap_bins(
    pieces: RDD[Block], specs: Sequence[FitSpec]
) -> tuple[RDD[Block], Sequence[FitSpec]]:
    """Remap the bins once instead of in every pass, if all fits have the same bin edges."""
    first_spec = specs[0]
    if not all(np.array_equal(spec.lookup, first_spec.lookup) for spec in specs):
        return pieces, specs
    remapped_rdd = pieces.map(
        lambda block: block._replace(columns=first_spec.own_bins(block.columns))
    )
    return remapped_rdd, [replace(spec, has_own_bins=True) for spec in specs]


def _filter_by_training_use(
    is_learnt: bool, pieces: Iterator[Block]
) -> Iterator[Block]:
    """Keep the rows that at least one fit trains on if ``is_learnt``, otherwise the rows that none does."""
    for block in pieces:
        if len(rows := np.flatnonzero((block.roles == LEARN).any(axis=0) == is_learnt)):
            yield Block(*(array.take(rows, axis=-1) for array in block))


def _transform_and_persist(
    pieces: RDD[Block], transform: Callable[[Iterator[Block]], Iterator[Block]]
) -> RDD[Block]:
    return pieces.mapPartitions(transform).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _boost_in_passes(
    blocks: DataFrame, specs: Sequence[FitSpec], keeps_trees: bool
) -> tuple[DataFrame, list[TrainingHistory]]:
    """Train all fits in distributed passes, returning the blocks with their final margins and each fit's history."""
    spark = blocks.sparkSession
    builders = {}
    run_numbers = count(1)
    block_rdd, specs = _remap_bins(blocks_to_rdd(checkpoint(blocks)), specs)
    histories, previous_rdds = [
        TrainingHistory(spec.settings, keeps_trees) for spec in specs
    ], ()
    train_rdd, holdout_rdd = (
        _transform_and_persist(block_rdd, partial(_filter_by_training_use, is_train))
        for is_train in (True, False)
    )
    broadcast_specs = spark.sparkContext.broadcast(specs)
    try:
        while runs := {
            fit: Run(specs[fit], len(history.curve), [])
            for fit, history in enumerate(histories)
            if history.wanted
        }:
            for _ in range(PASSES_PER_RUN):
                active_runs = {
                    fit: run
                    for fit, run in runs.items()
                    if len(run.trees) < histories[fit].wanted
                }
                if not active_runs:
                    break
                for fit in active_runs.keys() - builders.keys():
                    builders[fit] = _create_tree_builder(
                        specs[fit], runs[fit].first + len(runs[fit].trees)
                    )
                split_level(
                    train_rdd,
                    builders,
                    _make_gradient_batch_fn(broadcast_specs, active_runs, builders),
                )
                for fit in [
                    fit for fit, builder in builders.items() if not len(builder.open)
                ]:
                    runs[fit].trees.append(
                        builders.pop(fit).finished(specs[fit].settings.learning_rate)
                    )
            _record_metrics(spark, train_rdd.union(holdout_rdd), runs, histories)
            for rdd in previous_rdds:
                rdd.unpersist()
            previous_rdds = train_rdd, holdout_rdd
            train_rdd, holdout_rdd = (
                _transform_and_persist(rdd, partial(_update_margins, runs))
                for rdd in previous_rdds
            )
            if next(run_numbers) % RUNS_PER_CHECKPOINT == 0:
                train_rdd.checkpoint()
                holdout_rdd.checkpoint()
        return (
            checkpoint(blocks_to_dataframe(spark, train_rdd.union(holdout_rdd))),
            histories,
        )
    finally:
        broadcast_specs.destroy()
        for rdd in (*previous_rdds, train_rdd, holdout_rdd):
            rdd.unpersist()


def _prepare_blocks(
    rows: DataFrame, fits: Sequence[FitPlan]
) -> tuple[DataFrame, list[FitSpec], bool]:
    """Return the packed blocks, the fit specs, and whether the data is small enough for a single task."""
    specs = [fit.goal for fit in fits]
    n_rows = rows.count()
    n_features = len(specs[0].lookup)
    n_outputs = max(map(_count_outputs, specs))
    is_small = n_rows * row_bytes(n_features, n_outputs) <= task_bytes(
        rows.sparkSession
    )
    blocks = pack_blocks(rows, F.col(BINS), fits, n_outputs)
    return (
        coalesce_partitions(
            blocks, n_rows * row_bytes(n_features, n_outputs, len(fits))
        ),
        specs,
        is_small,
    )


def fit_boosters(
    rows: DataFrame, fits: Sequence[FitPlan], keeps_trees: bool = True
) -> list[tuple[Booster, list[dict]]]:
    """Train each fit on the binned ``rows``, returning its booster and learning curve (one record per tree grown).

    With validation rows, training stops ``patience`` trees after the best one, and the booster is truncated to the best.
    """

    def serialize_result(
        fit: int, _: BlockMargins, progress: TrainingHistory
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"fit": [fit], "outcome": [pickle.dumps(progress.outcome())]}
        )

    def build_booster(fit: FitPlan, trees: list[tuple]) -> Booster:
        base_tree = make_leaf_tree(
            [fit.goal.base] * _count_outputs(fit.goal), fit.goal.n_rows
        )
        return Booster(base_tree, [Tree(*tree).unbinned(fit.limits) for tree in trees])

    blocks, specs, is_small = _prepare_blocks(rows, fits)
    if is_small:
        results_df = _boost_in_tasks(
            blocks, specs, keeps_trees, serialize_result, "fit bigint, outcome binary"
        )
        results = [pickle.loads(payload) for _, payload in sorted(results_df.collect())]
    else:
        results = [
            history.outcome()
            for history in _boost_in_passes(blocks, specs, keeps_trees)[1]
        ]
    return [
        (build_booster(fit, trees), curve)
        for fit, (trees, curve) in zip(fits, results, strict=True)
    ]


def boost_and_predict(rows: DataFrame, fits: Sequence[FitPlan]) -> DataFrame:
    """Train each ``fit`` and return class probabilities for its held-out rows as ``votes``. The trees are discarded."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield from (
                BlockMargins(block, fit, spec, features=()).predictions(fit)
                for fit, spec in enumerate(specs)
            )

    blocks, specs, is_small = _prepare_blocks(rows, fits)
    if is_small:
        return checkpoint(
            _boost_in_tasks(
                blocks,
                specs,
                False,
                lambda fit, margins, _: margins.predictions(fit),
                PREDICTION_SCHEMA,
            )
        )
    return _boost_in_passes(blocks, specs, keeps_trees=False)[0].mapInArrow(
        predict, PREDICTION_SCHEMA
    )

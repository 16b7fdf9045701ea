"""Random forests and boosted trees that select features by name and return class probabilities as arrays."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import product
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.expressions import feature_array, feature_count, literal
from featuremill.models.array_forest import ArrayForest
from featuremill.models.bagging import fit_forests
from featuremill.models.binning import BinBorders, assign_bins, fit_borders, quantise
from featuremill.models.blocks import (
    BINS,
    DRAW,
    LEARN,
    PREDICT,
    ROW_ID,
    VALIDATE,
    FitPlan,
    FitSpec,
    pack_blocks,
)
from featuremill.models.boosting import Booster, boost_and_predict, fit_boosters
from featuremill.models.settings import (
    BoostingSettings,
    ForestSettings,
    LargeForestSettings,
    TreeSettings,
)
from featuremill.models.tree_table import TreeTable
from featuremill.operators.joins import union_tables
from featuremill.operators.matrices import to_matrix
from featuremill.operators.scaling import Scaler, minmax_scale
from featuremill.runtime import (
    MAX_ROWS_PER_TASK,
    checkpoint,
    map_concurrently,
    repartition_for_training,
)
from featuremill.sources.model_folders import load_model, save_model
from featuremill.sources.tables import create_local_dataframe

VECTOR = "_features"
IS_VALID = "_is_valid"
MAX_CLASSES = 100

# MLlib uses 32-bit node IDs, which limits tree depth.
MAX_FOREST_DEPTH = 30

# Maximum feature values per partition, so wide tables get fewer rows per task.
MAX_VALUES_PER_TASK = 1 << 23


def _assemble_features(
    df: DataFrame, features: Sequence[str], scaler: Scaler | None
) -> DataFrame:
    values = feature_array(df, features)
    if scaler is not None:
        values = F.array(*map(F.expr, scaler.expressions().values()))
    return df.withColumn(VECTOR, values)


def _to_mllib_vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(VECTOR, array_to_vector(VECTOR))


class SharedBins:
    """Binned features shared across fits, computed lazily on first use."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = keys
        self._rows = rows
        self._lock = Lock()
        self._binned = None

    def get(self) -> tuple[DataFrame, BinBorders]:
        """Return the checkpointed rows and their bin borders, which are fitted on training rows only."""
        with self._lock:
            if self._binned is None:
                vector = F.col(VECTOR)
                key_hash = F.xxhash64(*self.keys)
                borders = fit_borders(
                    self._rows.where(~F.col(IS_VALID)), vector, key_hash
                )
                binned = self._rows.withColumns(
                    {DRAW: key_hash, BINS: quantise(vector, borders.limits)}
                ).drop(VECTOR)
                self._binned = (
                    checkpoint(
                        binned.withColumn(ROW_ID, F.monotonically_increasing_id())
                    ),
                    borders,
                )
            return self._binned


@dataclass(frozen=True)
class BinSubset:
    """A view of the ``wider`` bins that selects the feature indices in ``places`` without rebinning."""

    wider: SharedBins | BinSubset
    places: list[int]

    def get(self) -> tuple[DataFrame, BinBorders]:
        """Return the binned rows and bin borders for the selected features."""
        rows, borders = self.wider.get()
        selected_bins = F.concat(
            *(F.substring(BINS, index + 1, 1) for index in self.places)
        )
        return rows.withColumn(BINS, selected_bins), BinBorders(
            *(part[self.places] for part in borders)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors that are assembled, checkpointed and binned once, then reused across fits."""

    rows: DataFrame
    features: list[str]
    scaler: Scaler | None
    bins: SharedBins | BinSubset
    changes: Sequence[Callable[[DataFrame], DataFrame]] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        keep: Sequence[str],
        valid: Column | None = None,
        scale: bool = False,
    ) -> TrainingSet:
        """Build a training set from finite ``features``, retaining ``keys`` and ``keep`` (e.g. labels and folds).

        Rows matching ``valid`` are held out for early stopping and trial ranking. If ``scale`` is set, a min-max
        scaler is fitted on the remaining rows and stored with every model.
        """
        flagged_df = df.withColumn(IS_VALID, F.lit(False) if valid is None else valid)
        scaler = (
            minmax_scale(flagged_df.where(~F.col(IS_VALID)), features)
            if scale
            else None
        )
        rows = _assemble_features(flagged_df, features, scaler).select(
            *keys, *keep, IS_VALID, VECTOR
        )
        n_rows, n_features = df.agg(
            F.count("*"), F.max(feature_count(df, features))
        ).first()
        max_rows = min(MAX_ROWS_PER_TASK, MAX_VALUES_PER_TASK // (n_features or 1))
        partitioned_df = repartition_for_training(
            rows, keys, n_rows, max_rows_per_task=max_rows
        )
        return cls(
            partitioned_df, list(features), scaler, SharedBins(partitioned_df, keys)
        )

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> TrainingSet:
        """Return a copy with ``transform`` applied. The bins are reused, so it must not modify the features."""
        return replace(
            self, rows=transform(self.rows), changes=(*self.changes, transform)
        )

    def where(self, condition: Column | str) -> TrainingSet:
        """Return a copy filtered by ``condition``."""
        return self.changed(lambda rows: rows.where(condition))

    def without_validation(self) -> TrainingSet:
        """Return a copy that treats validation rows as training rows."""
        return self.changed(lambda rows: rows.withColumn(IS_VALID, F.lit(False)))

    def narrowed(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy with a subset of the scalar features, reusing the existing bins."""
        indices = list(map(self.features.index, features))
        scaler = self.scaler and self.scaler.narrowed(features)
        rows = self.rows.withColumn(
            VECTOR, F.array(*(F.col(VECTOR)[index] for index in indices))
        )
        return replace(
            self,
            rows=rows,
            features=list(features),
            scaler=scaler,
            bins=BinSubset(self.bins, indices),
        )

    def binned(self) -> DataFrame:
        """Return the rows with the feature vector replaced by the ``BINS`` column."""
        return reduce(DataFrame.transform, self.changes, self.bins.get()[0])

    def plan(
        self, settings: TreeSettings, label: Column, offset: Column, **kwargs
    ) -> FitPlan:
        """Build a fit plan for the binned rows, coarsening the shared bins to at most ``settings.n_bins``."""
        borders = self.bins.get()[1]
        limits = borders.thinned(settings.n_bins - 1).limits
        role = F.when(F.col(IS_VALID), VALIDATE).otherwise(LEARN)
        return FitPlan(
            FitSpec(settings, lookup=assign_bins(limits, borders.limits), **kwargs),
            limits,
            label,
            role,
            offset,
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with its training ``settings`` and the metadata needed for scoring.

    A regressor has no ``classes`` and adds a ``predicted`` column. A classifier adds ``probs``, ordered by
    ``classes``. Classes missing from ``trained`` get probability 0, and ``probs`` is null if there were no training
    rows. The learning ``curve`` is only available on a freshly fitted booster.
    """

    features: list[str]
    scaler: Scaler | None
    member: Model | ArrayForest | Booster | TreeTable | None
    classes: list[int] | None = None
    trained: list[int] | None = None
    settings: dict = field(default_factory=dict)
    curve: Sequence[dict] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Score a DataFrame with the feature columns in any order. Supports streaming, except for large forests."""
        return self.transform_vectors(
            _assemble_features(df, self.features, self.scaler)
        )

    def transform_vectors(self, rows: DataFrame) -> DataFrame:
        """Score rows of a :class:`TrainingSet`."""
        if self.classes is None and isinstance(self.member, Booster):
            return rows.withColumn(
                "predicted", self.member.score(F.col(VECTOR))[0]
            ).drop(VECTOR)
        if self.classes is None and isinstance(self.member, TreeTable):
            votes_df = self.member.with_votes(rows, F.col(VECTOR), "_votes")
            return votes_df.withColumn(
                "predicted", F.col("_votes")[0] / self.settings["n_trees"]
            ).drop(VECTOR, "_votes")
        if self.classes is None:
            return self.member.transform(_to_mllib_vectors(rows)).drop(VECTOR)
        if isinstance(self.member, Booster):
            rows = rows.withColumn(
                "_votes", self.member.score(F.col(VECTOR), as_probabilities=True)
            )
        elif isinstance(self.member, TreeTable):
            rows = self.member.with_votes(rows, F.col(VECTOR), "_votes")
        elif isinstance(self.member, ArrayForest):
            rows = rows.withColumn("_votes", self.member.score(F.col(VECTOR)))
        elif self.member is None:
            rows = rows.withColumn("_votes", F.lit([1.0]))
        else:
            rows = self.member.transform(_to_mllib_vectors(rows)).withColumn(
                "_votes", vector_to_array("_votes")
            )
        return rows.withColumn(
            "probs", _votes_to_probabilities("_votes", self.trained, self.classes)
        ).drop(VECTOR, "_votes")

    def importances(self) -> dict[str, float]:
        """Return feature importances (mean share of each tree's split gain) for a forest with scalar features."""
        is_table = isinstance(self.member, TreeTable)
        scores = (
            self.member.importances()
            if is_table
            else self.member.featureImportances.toArray()
        )
        return dict(zip(self.features, scores.tolist(), strict=True))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees with their feature names, scaler, classes and settings."""
        metadata = {
            name: getattr(self, name)
            for name in ("features", "classes", "trained", "settings")
        }
        parts = [
            (
                self.member.to_table(spark)
                if isinstance(self.member, Booster)
                else self.member
            )
        ]
        if isinstance(self.member, TreeTable):
            limits = [
                {"feature": index, "limits": borders}
                for index, borders in enumerate(self.member.limits)
            ]
            parts = [
                self.member.pieces,
                create_local_dataframe(
                    spark, limits, "feature int, limits array<double>"
                ).coalesce(1),
            ]
            metadata["waves"] = self.member.waves
        save_model(
            spark,
            folder,
            parts if self.member else [],
            scaler=self.scaler and asdict(self.scaler),
            **metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model written by :meth:`save`. A large forest is not collected to the driver."""
        parts, metadata = load_model(spark, folder)
        ensemble = next(iter(parts), None)
        scaler = metadata.pop("scaler")
        if "waves" in metadata:
            limits = to_matrix(parts[1].toArrow().sort_by("feature")["limits"])
            n_outputs = len(metadata["trained"]) if metadata["trained"] else 1
            ensemble = TreeTable(ensemble, n_outputs, metadata.pop("waves"), limits)
        elif isinstance(ensemble, DataFrame):
            ensemble = Booster.from_table(ensemble)
        return cls(member=ensemble, scaler=scaler and Scaler(**scaler), **metadata)


def _votes_to_probabilities(
    votes: str, trained_classes: Sequence[int], classes: Sequence[int]
) -> Column:
    """Normalise ``votes`` to class probabilities, uniform over ``trained_classes`` if there are no votes."""
    total = " + ".join(f"{votes}[{index}]" for index in range(len(trained_classes)))
    template = (
        f"coalesce(try_divide({votes}[{{}}], {total}), 1 / {len(trained_classes)})"
    )
    probs = ", ".join(
        (
            template.format(trained_classes.index(label))
            if label in trained_classes
            else "0D"
        )
        for label in classes
    )
    return F.expr(f"array({probs})" if trained_classes else "NULL").cast(
        "array<double>"
    )


def class_index(label: str, classes: Sequence[int]) -> Column:
    """Return the zero-based index of the ``label`` column's value in ``classes``, or -1 if absent."""
    return (
        F.array_position(literal(list(classes), "array<bigint>"), F.col(label)) - 1
    ).cast("int")


def _forest_params(settings: ForestSettings) -> dict:
    return {
        "featuresCol": VECTOR,
        "numTrees": settings.n_trees,
        "maxDepth": min(settings.max_depth, MAX_FOREST_DEPTH),
        "minInstancesPerNode": settings.min_leaf,
        "maxBins": settings.max_bins,
        "cacheNodeIds": True,
        "seed": settings.seed,
    }


def _count_training_rows(
    data: TrainingSet, label: str, classes: Sequence[int] | None, folds: int = 1
) -> list[Row]:
    """Count training rows by ``label``, and by ``fold`` if there are multiple folds."""
    is_known = (
        F.col(label).isNotNull() if classes is None else F.col(label).isin(*classes)
    )
    group_cols = [
        F.col(label).alias("label"),
        (F.col("fold") if folds > 1 else F.lit(0)).alias("fold"),
    ]
    counts = (
        data.rows.where(is_known & ~F.col(IS_VALID))
        .groupBy(*group_cols)
        .count()
        .take(MAX_CLASSES * folds + 1)
    )
    if len({row.label for row in counts}) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return counts


def _class_counts(census: Sequence[Row], held_out: int | None = None) -> Counter[int]:
    return sum(
        (Counter({label: count}) for label, fold, count in census if fold != held_out),
        Counter(),
    )


def _class_weights(counts: Mapping[int, int], settings: TreeSettings) -> list[float]:
    mean_count = sum(counts.values()) / len(counts)
    weights = [
        mean_count / counts[label] if settings.balanced else 1.0
        for label in sorted(counts)
    ]
    if len(weights) == 2 and isinstance(settings, BoostingSettings):
        weights[1] *= settings.positive_weight
    return weights


def plan_classifier(
    data: TrainingSet, label: str, counts: Mapping[int, int], settings: TreeSettings
) -> FitPlan:
    """Build a classifier fit plan for ``label``, given the training row ``counts`` per class."""
    weights = _class_weights(counts, settings)
    trained_classes = sorted(counts)
    total_weight = float(
        np.dot(weights, [counts[class_label] for class_label in trained_classes])
    )
    spec_kwargs = {
        "class_weights": weights,
        "n_rows": sum(counts.values()),
        "magnitude": total_weight,
    }
    return data.plan(
        settings, class_index(label, trained_classes), F.lit(0.0), **spec_kwargs
    )


def _fit_mllib_classifier(
    data: TrainingSet, label: str, counts: Mapping[int, int], settings: ForestSettings
) -> Model:
    target = class_index(label, sorted(counts))
    weight = literal(_class_weights(counts, settings), "array<double>")[target]
    train_df = data.rows.where(~F.col(IS_VALID)).select(
        VECTOR, target.alias("label"), weight.alias("weight")
    )
    forest = RandomForestClassifier(
        **_forest_params(settings), weightCol="weight", probabilityCol="_votes"
    )
    return (
        forest.fit(_to_mllib_vectors(train_df))
        .setPredictionCol("")
        .setRawPredictionCol("")
    )


class Target(NamedTuple):
    """An integer ``label`` column and its candidate settings. ``classes`` defaults to the observed labels."""

    label: str
    candidates: Sequence[TreeSettings]
    classes: Sequence[int] | None = None


def _fit_ensembles(
    data: TrainingSet, tasks: Sequence[tuple[str, Mapping[int, int], TreeSettings]]
) -> list[tuple]:
    """Return (ensemble, learning curve) for each (label, class counts, settings) task. Settings must share a type."""
    label_filters = [F.col(label).isin(sorted(counts)) for label, counts, _ in tasks]
    if isinstance(settings := tasks[0][-1], ForestSettings):
        return [
            (_fit_mllib_classifier(data.where(condition), *task), ())
            for condition, task in zip(label_filters, tasks)
        ]
    labelled = data.where(F.array_contains(F.array(*label_filters), True))
    plans = [plan_classifier(labelled, *task) for task in tasks]
    plans = [
        plan._replace(role=F.when(condition, plan.role))
        for condition, plan in zip(label_filters, plans)
    ]
    if isinstance(settings, LargeForestSettings):
        return [(forest, ()) for forest in fit_forests(labelled.binned(), plans)]
    return fit_boosters(labelled.binned(), plans)


def fit_targets(data: TrainingSet, targets: Sequence[Target]) -> list[list[TreeModel]]:
    """Fit each target's classifiers in shared passes, skipping its null labels. All settings must share a type."""
    row_counts = map_concurrently(
        data.rows.sparkSession,
        lambda target: _count_training_rows(data, target.label, target.classes),
        targets,
    )
    target_counts = list(zip(targets, map(_class_counts, row_counts)))
    tasks = [
        (target.label, counts, settings)
        for target, counts in target_counts
        if len(counts) > 1
        for settings in target.candidates
    ]
    fitted = iter(_fit_ensembles(data, tasks) if tasks else ())

    def build_model(
        target: Target, trained_classes: list[int], settings: TreeSettings
    ) -> TreeModel:
        ensemble, curve = next(fitted) if len(trained_classes) > 1 else (None, ())
        classes = trained_classes if target.classes is None else list(target.classes)
        return TreeModel(
            data.features,
            data.scaler,
            ensemble,
            classes,
            trained_classes,
            asdict(settings),
            curve,
        )

    return [
        [
            build_model(target, sorted(counts), settings)
            for settings in target.candidates
        ]
        for target, counts in target_counts
    ]


def fit_classifiers(
    data: TrainingSet,
    label: str,
    candidates: Sequence[TreeSettings],
    classes: Sequence[int] | None = None,
) -> list[TreeModel]:
    """Fit one classifier per candidate to an integer ``label``, sharing passes over the data.

    All ``candidates`` must share a type. Null labels are skipped. ``classes`` defaults to the observed labels.
    """
    return fit_targets(data, [Target(label, candidates, classes)])[0]


def fit_classifier(
    data: TrainingSet,
    label: str,
    settings: TreeSettings,
    classes: Sequence[int] | None = None,
) -> TreeModel:
    """Fit a single classifier with the given ``settings``. See :func:`fit_classifiers`."""
    return fit_classifiers(data, label, [settings], classes)[0]


def _held_out_votes(rows: DataFrame, plans: Sequence[FitPlan]) -> DataFrame:
    if isinstance(plans[0].goal.settings, BoostingSettings):
        return boost_and_predict(rows, plans)
    forests = fit_forests(rows, plans)

    def score_held_out(index: int) -> DataFrame:
        blocks = pack_blocks(rows.where(plans[index].role == PREDICT), F.col(BINS))
        return checkpoint(
            forests[index]
            .votes(blocks, plans[index].goal.own_bins)
            .withColumn("fit", F.lit(index))
        )

    return union_tables(
        map_concurrently(rows.sparkSession, score_held_out, range(len(plans)))
    )


def cross_validate(
    data: TrainingSet,
    label: str,
    classes: Sequence[int],
    candidates: Sequence[TreeSettings],
    folds: int,
) -> DataFrame:
    """Return out-of-fold ``probs`` per ``trial`` for every row whose label is in ``classes``.

    Folds come from the ``fold`` column. All trials and folds share passes over the binned rows. Models are fitted
    separately only for MLlib forests, or when a training split lacks a class or has fewer than two.
    """
    data, tasks = data.where(F.col(label).isin(*classes)), list(
        product(range(len(candidates)), range(folds))
    )
    row_counts = _count_training_rows(data, label, classes, folds)
    counts = [_class_counts(row_counts, fold) for fold in range(folds)]
    trained_classes = sorted(_class_counts(row_counts))

    def fit_and_score(task: tuple[int, int]) -> DataFrame:
        trial, fold = task
        model = fit_classifier(
            data.where(F.col("fold") != fold), label, candidates[trial], classes
        )
        if isinstance(model.member, Model):
            model = replace(
                model, member=ArrayForest.of(data.rows.sparkSession, model.member)
            )
        scored = model.transform_vectors(data.rows.where(F.col("fold") == fold))
        return checkpoint(scored.drop(IS_VALID).withColumn("trial", F.lit(trial)))

    def plan_fold(trial: int, fold: int) -> FitPlan:
        plan = plan_classifier(data, label, counts[fold], candidates[trial])
        return plan._replace(
            role=F.when(F.col("fold") == fold, PREDICT).when(plan.label >= 0, plan.role)
        )

    if isinstance(candidates[0], ForestSettings) or min(map(len, counts)) < max(
        2, len(trained_classes)
    ):
        return union_tables(
            map_concurrently(data.rows.sparkSession, fit_and_score, tasks)
        )
    rows = data.binned()
    votes = _held_out_votes(rows, [plan_fold(*task) for task in tasks])
    probs = _votes_to_probabilities("votes", trained_classes, classes).alias("probs")
    scores = votes.select(ROW_ID, probs, F.expr(f"int(fit DIV {folds}) AS trial"))
    return checkpoint(rows.join(scores, ROW_ID).drop(ROW_ID, DRAW, BINS, IS_VALID))


def _plan_regressors(
    data: TrainingSet, label: str, candidates: Sequence[TreeSettings]
) -> list[FitPlan]:
    rows = data.binned()
    target = F.col(label).cast("double")
    n_rows, mean, stddev = (
        rows.where(~F.col(IS_VALID))
        .agg(F.count("*"), F.avg(target), F.stddev_pop(target))
        .first()
    )
    if not n_rows:
        raise ValueError("trees need training rows")
    spec_kwargs = {
        "class_weights": [],
        "n_rows": n_rows,
        "magnitude": n_rows * stddev,
        "base": mean,
    }
    return [
        data.plan(settings, target, F.lit(mean), **spec_kwargs)
        for settings in candidates
    ]


def boost_regressors(
    data: TrainingSet,
    label: str,
    candidates: Sequence[BoostingSettings],
    keeps_trees: bool = True,
) -> list[TreeModel]:
    """Fit a squared-error booster per candidate in shared passes, starting from the mean of a finite ``label``."""
    fitted = fit_boosters(
        data.binned(), _plan_regressors(data, label, candidates), keeps_trees
    )
    return [
        TreeModel(
            data.features, data.scaler, booster, settings=asdict(settings), curve=curve
        )
        for settings, (booster, curve) in zip(candidates, fitted)
    ]


def fit_regressor(data: TrainingSet, label: str, settings: TreeSettings) -> TreeModel:
    """Fit a tree ensemble to a finite numeric ``label`` using squared-error loss."""
    if isinstance(settings, BoostingSettings):
        return boost_regressors(data, label, [settings])[0]
    if isinstance(settings, LargeForestSettings):
        (table,) = fit_forests(data.binned(), _plan_regressors(data, label, [settings]))
        return TreeModel(data.features, data.scaler, table, settings=asdict(settings))
    train_df = _to_mllib_vectors(data.rows.where(~F.col(IS_VALID))).withColumn(
        "label", F.col(label).cast("double")
    )
    forest = RandomForestRegressor(
        **_forest_params(settings), predictionCol="predicted"
    ).fit(train_df)
    return TreeModel(data.features, data.scaler, forest, settings=asdict(settings))

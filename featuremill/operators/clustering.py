"""K-means and Ward clustering, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import feature_array, literal
from featuremill.operators.distances import nearest_centres
from featuremill.operators.matrices import batch_infer
from featuremill.operators.splits import SEED
from featuremill.runtime import checkpoint, map_concurrently, repartition_for_training

MAX_ITERATIONS = 20
FINE_CLUSTERS = 100
FINE_ITERATIONS = 10

# K-means initialisation can return too few centres when a few outliers dominate, so retry with more steps.
SEEDING_PASSES = (2, 8, 32, 128)


@dataclass(frozen=True)
class Centres:
    """Cluster centres over the named columns, one per row of ``points``."""

    columns: list[str]
    points: np.ndarray

    def nearest(self, df: DataFrame) -> dict[str, Column]:
        """Return the nearest centre's ``cluster_id`` (lowest on ties) and ``distance``, or nulls without centres."""
        points = self.points

        def assign(rows: np.ndarray) -> np.ndarray:
            return np.column_stack(nearest_centres(rows, points))

        if not len(points):
            return {
                "cluster_id": F.lit(None).cast("int"),
                "distance": F.lit(None).cast("double"),
            }
        assignment = batch_infer(feature_array(df, self.columns), lambda: assign)
        return {"cluster_id": assignment[0].cast("int"), "distance": assignment[1]}

    def coordinate(self, cluster_id: Column, name: str) -> Column:
        """Return the cluster centre's coordinate for the column ``name``."""
        return F.get(
            literal(self.points[:, self.columns.index(name)].tolist(), "array<double>"),
            cluster_id,
        )


def fit_kmeans(
    train: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = SEED,
    restarts: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> Centres:
    """Run k-means ``restarts`` times and return the centres of the lowest-cost run, in sorted order.

    Duplicate rows are first aggregated into weighted points. With at most ``k`` distinct points, each is a centre.
    """
    distinct_df = checkpoint(
        train.groupBy(feature_array(train, columns).alias("point")).count()
    )
    n_points = distinct_df.count()
    vectors = distinct_df.withColumn("features", array_to_vector("point"))
    if n_points <= k:
        centres = [row.point for row in distinct_df.collect()]
    elif k == 1:
        centres = [
            vectors.select(Summarizer.mean(F.col("features"), F.col("count")))
            .first()[0]
            .tolist()
        ]
    else:
        points = repartition_for_training(vectors, ["point"], n_points)

        def run_kmeans(attempt: int) -> tuple[float, list[list[float]]]:
            for init_steps in SEEDING_PASSES:
                estimator = KMeans(
                    k=k,
                    seed=seed + attempt,
                    initSteps=init_steps,
                    maxIter=max_iterations,
                    tol=0.0,
                )
                model = estimator.setWeightCol("count").fit(points)
                fitted_centres = [centre.tolist() for centre in model.clusterCenters()]
                if len(fitted_centres) == k:
                    break
            return model.summary.trainingCost, fitted_centres

        _, centres = min(
            map_concurrently(train.sparkSession, run_kmeans, range(restarts))
        )
    return Centres(
        list(columns),
        np.array(sorted(centres)) if centres else np.empty((0, len(columns))),
    )


@dataclass(frozen=True)
class WardClusters:
    """Ward clusters with centroids ``means``. ``merged[i]`` is the cluster ID assigned to ``fine`` cluster i."""

    fine: Centres
    merged: list[int]
    means: Centres

    def label(self, df: DataFrame, is_train: Column) -> Column:
        """Assign training rows to their merged cluster and all other rows to the nearest centroid."""
        merged_id = F.get(
            literal(self.merged, "array<int>"), self.fine.nearest(df)["cluster_id"]
        )
        return F.when(is_train, merged_id).otherwise(
            self.means.nearest(df)["cluster_id"]
        )


def ward_merge(means: np.ndarray, sizes: np.ndarray, k: int) -> list[list[int]]:
    """Merge weighted points into ``k`` groups, at each step choosing the pair that adds the least squared error."""
    means, sizes, groups = (
        means.astype(float),
        sizes.astype(float),
        [[index] for index in range(len(means))],
    )

    def compute_merge_costs(group: int) -> np.ndarray:
        added_error = np.square(means - means[group]).sum(axis=1) / (
            1 / sizes + 1 / sizes[group]
        )
        return np.where(
            np.arange(len(means)) == group,
            np.inf,
            np.fmin(added_error, np.finfo(float).max),
        )

    cost = np.array([compute_merge_costs(group) for group in range(len(groups))])
    while len(groups) > k:
        target, source = np.unravel_index(cost.argmin(), cost.shape)
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        groups[target] += groups.pop(source)
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
        cost = np.delete(np.delete(cost, source, axis=0), source, axis=1)
        cost[target] = cost[:, target] = compute_merge_costs(target)
    return groups


def fit_ward(
    train: DataFrame,
    columns: Sequence[str],
    k: int = 5,
    fine_clusters: int = FINE_CLUSTERS,
    iterations: int = FINE_ITERATIONS,
) -> WardClusters:
    """Fit Ward linkage on a k-means summary of the data. Exact for up to ``fine_clusters`` distinct points."""
    fine_centres = fit_kmeans(
        train, columns, fine_clusters, restarts=1, max_iterations=iterations
    )
    vector = array_to_vector(feature_array(train, columns))
    assigned_df = train.select(
        fine_centres.nearest(train)["cluster_id"].alias("fine"), vector.alias("vector")
    )
    summary = sorted(
        assigned_df.groupBy("fine")
        .agg(F.count("*"), Summarizer.mean(F.col("vector")))
        .collect()
    )
    sizes = np.array([size for _, size, _ in summary])
    means = np.array([mean.toArray() for _, _, mean in summary]).reshape(
        -1, len(columns)
    )

    merged_ids = [0] * len(fine_centres.points)
    centres = []
    for cluster_id, group in enumerate(ward_merge(means, sizes, k)):
        centres.append(np.average(means[group], axis=0, weights=sizes[group]))
        for index in group:
            merged_ids[summary[index].fine] = cluster_id
    return WardClusters(
        fine_centres,
        merged_ids,
        Centres(list(columns), np.array(centres).reshape(-1, len(columns))),
    )

"""PCA and clustering of the panel. All models are fitted on the labelled rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.operators.clustering import (
    FINE_CLUSTERS,
    FINE_ITERATIONS,
    Centres,
    WardClusters,
    fit_kmeans,
    fit_ward,
)
from featuremill.operators.families import column_families, aggregate_by_family
from featuremill.operators.principal import Projection, pca_by_group
from featuremill.operators.scaling import Scaler, standard_scale
from featuremill.operators.windows import group_lags, rolling_full, with_history
from featuremill.plans.market.panel import (
    ABSORPTION_LAG_COLUMNS,
    IS_LABELLED,
    read_panel,
)
from featuremill.runtime import checkpoint, run_concurrently
from featuremill.sources.schemas import INDICATORS

KMEANS_CLUSTERS = 10
WARD_CLUSTERS = 5


@dataclass(frozen=True)
class ProfileClusters:
    """Ward clusters of the standardised 20-day absorption profiles."""

    scaler: Scaler
    clusters: WardClusters

    def assign(self, panel: DataFrame) -> DataFrame:
        """Return the ``cluster_id`` for each ``row_no``."""
        scaled = self.scaler.transform(panel)
        return scaled.select(
            "row_no",
            self.clusters.label(scaled, F.expr(IS_LABELLED)).alias("cluster_id"),
        )


@dataclass(frozen=True)
class IndicatorFamilyModel:
    """The first principal component and k-means centres of one indicator family."""

    number: int
    axis: Projection
    centres: Centres


def get_percentage_columns(indicators: Sequence[str]) -> list[str]:
    """Return the indicators whose names end in ``_pct`` or contain a percent sign."""
    return [name for name in indicators if name.endswith("_pct") or "%" in name]


def fit_behavior_clusters(panel: DataFrame, indicators: Sequence[str]) -> Centres:
    """Fit k-means with ten clusters on all percentage columns."""
    return fit_kmeans(
        panel.where(IS_LABELLED), get_percentage_columns(indicators), KMEANS_CLUSTERS
    )


def fit_profile_clusters(
    panel: DataFrame,
    fine_clusters: int = FINE_CLUSTERS,
    iterations: int = FINE_ITERATIONS,
) -> ProfileClusters:
    """Fit five clusters of absorption profiles; more ``fine_clusters`` better approximate exact Ward linkage."""
    labelled = panel.where(IS_LABELLED)
    scaler = standard_scale(labelled, ABSORPTION_LAG_COLUMNS)
    scaled = scaler.transform(labelled)
    return ProfileClusters(
        scaler,
        fit_ward(
            scaled, ABSORPTION_LAG_COLUMNS, WARD_CLUSTERS, fine_clusters, iterations
        ),
    )


def fit_family_models(
    panel: DataFrame, indicators: Sequence[str]
) -> list[IndicatorFamilyModel]:
    """Fit PCA and k-means per indicator family. The PCA fits share two passes and run concurrently with k-means."""
    labelled = panel.where(IS_LABELLED)
    families = column_families(indicators)
    if not families:
        return []
    kmeans_tasks = [
        partial(fit_kmeans, labelled, cols, KMEANS_CLUSTERS, restarts=1)
        for cols in families.values()
    ]
    pca_task = partial(pca_by_group, labelled, list(families.values()))
    projections, *centres = run_concurrently(
        panel.sparkSession, pca_task, *kmeans_tasks
    )
    return list(map(IndicatorFamilyModel, families, projections, centres))


def compute_family_window_features(
    panel: DataFrame, families: Sequence[IndicatorFamilyModel]
) -> DataFrame:
    """Compute the PCA score, cluster, and within-cluster lags and rolling totals for each row and family.

    Labelled and unlabelled rows use separate window partitions, so prediction rows never leak into training features.
    """
    models = {family.number: family for family in families}

    def build_family_exprs(number: int) -> dict[str, Column]:
        return {
            "score": models[number].axis.score(),
            "cluster_id": models[number].centres.nearest(panel)["cluster_id"],
        }

    columns = {number: family.axis.columns for number, family in models.items()}
    df = aggregate_by_family(
        panel.withColumn("labelled", F.expr(IS_LABELLED)),
        ["row_no", "labelled"],
        columns,
        build_family_exprs,
    )
    series = checkpoint(df).withColumn("cluster_log", F.log1p("cluster_id"))
    partition_cols = ["family_no", "cluster_id", "labelled"]
    return with_history(
        series, partition_cols, ["row_no"], group_lags("score"), rolling_full("score")
    ).drop("labelled")


def market_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten broker behaviour clusters, and return each row's cluster and distance to its centre."""
    panel = read_panel(spark, data_dir)
    return panel.withColumns(
        fit_behavior_clusters(panel, INDICATORS).nearest(panel)
    ).select("row_no", "cluster_id", "distance")


def market_ward_clusters(
    spark: SparkSession,
    data_dir: str,
    fine_clusters: int = FINE_CLUSTERS,
    iterations: int = FINE_ITERATIONS,
) -> DataFrame:
    """Fit five hierarchical clusters of absorption profiles, and return each row's cluster."""
    panel = read_panel(spark, data_dir)
    return fit_profile_clusters(panel, fine_clusters, iterations).assign(panel)


def market_family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component score for each row and indicator family."""
    panel = read_panel(spark, data_dir)
    families = column_families(INDICATORS)
    projections = dict(
        zip(families, pca_by_group(panel.where(IS_LABELLED), list(families.values())))
    )
    return aggregate_by_family(
        panel,
        ["row_no"],
        families,
        lambda number: {"score": projections[number].score()},
    )


def market_family_cluster_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling totals of each family's PCA score within that family's clusters."""
    panel = read_panel(spark, data_dir)
    return compute_family_window_features(panel, fit_family_models(panel, INDICATORS))

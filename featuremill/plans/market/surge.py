"""End-to-end market pipeline: signal and family features, boosted trees, and predictions for the public rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.rowwise import row_stats
from featuremill.models.settings import BoostingSettings
from featuremill.models.trees import TrainingSet, TreeModel, fit_classifier
from featuremill.operators.cleaning import fill_non_finite
from featuremill.operators.clustering import Centres
from featuremill.operators.metrics import classification_report
from featuremill.plans.market.panel import (
    ABSORPTION_LAG_COLUMNS,
    FIRST_PUBLIC_ROW,
    IS_LABELLED,
    PANEL_KEYS,
    holdout_split,
    panel_columns,
    read_panel_csv,
    read_panel_files,
    with_row_features,
)
from featuremill.plans.market.structure import (
    IndicatorFamilyModel,
    ProfileClusters,
    compute_family_window_features,
    fit_behavior_clusters,
    fit_family_models,
    fit_profile_clusters,
    get_percentage_columns,
)
from featuremill.runtime import checkpoint, run_concurrently
from featuremill.sources.csv_files import plain_name, write_csv
from featuremill.sources.model_folders import from_json_value, to_json_dict
from featuremill.sources.model_versions import current_version, new_version
from featuremill.sources.schemas import INDICATORS
from featuremill.sources.storage import read_json, write_json, write_report

SURGE_CLASSES = [0, 1]

# Upweight the positive class: surges are rare, so unweighted trees would seldom predict a probability above 0.5.
SURGE_BOOSTING = BoostingSettings(
    max_depth=4, min_leaf=10, feature_share=0.5, positive_weight=3.0
)


@dataclass(frozen=True)
class PanelFeaturePipeline:
    """Feature steps fitted on labelled rows before the classifier. Steps with missing input columns are skipped."""

    indicators: list[str]
    behavior: Centres | None
    profiles: ProfileClusters | None
    families: list[IndicatorFamilyModel]

    @classmethod
    def fit(cls, panel: DataFrame, indicators: Sequence[str]) -> PanelFeaturePipeline:
        """Fit all steps concurrently."""
        tasks = [
            lambda: (
                fit_behavior_clusters(panel, indicators)
                if get_percentage_columns(indicators)
                else None
            ),
            lambda: (
                fit_profile_clusters(panel)
                if set(ABSORPTION_LAG_COLUMNS) <= set(indicators)
                else None
            ),
            lambda: fit_family_models(panel, indicators),
        ]
        return cls(list(indicators), *run_concurrently(panel.sparkSession, *tasks))

    def transform(self, panel: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add signals, clusters, and family stats and windows to a cleaned panel; return it with all feature names."""
        df, feature_cols = with_row_features(panel, self.indicators)
        feature_exprs = {
            f"family_{name}_{family.number}": expr
            for family in self.families
            for name, expr in row_stats(family.axis.columns).items()
        }
        if self.behavior:
            feature_exprs |= {
                f"behavior_{name}": expr
                for name, expr in self.behavior.nearest(panel).items()
            }
        df = df.withColumns(feature_exprs)
        feature_cols = [*feature_cols, *feature_exprs]
        tables = [
            self.profiles
            and self.profiles.assign(panel).toDF("row_no", "profile_cluster")
        ]
        for table in filter(
            None, [*tables, self.families and self._window_columns(panel)]
        ):
            df = df.join(table, "row_no")
            feature_cols = [*feature_cols, *table.columns[1:]]
        return checkpoint(df), feature_cols

    def _window_columns(self, panel: DataFrame) -> DataFrame:
        """Pivot the window features to one column per family and feature; incomplete windows are filled with 0."""
        windows = compute_family_window_features(panel, self.families)
        template = (
            "coalesce(max({name}) FILTER (WHERE family_no = {no}), 0) AS {name}_{no}"
        )
        names = windows.drop("row_no", "family_no").columns
        exprs = [
            F.expr(template.format(name=name, no=family.number))
            for family in self.families
            for name in names
        ]
        return windows.groupBy("row_no").agg(*exprs)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fitted pipeline alongside the tree model."""
        write_json(spark, f"{model_dir}/features.json", to_json_dict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> PanelFeaturePipeline:
        """Load a pipeline written by :meth:`save`."""
        return from_json_value(cls, read_json(spark, f"{model_dir}/features.json"))


def _predict_labels(df: DataFrame, model_dir: str) -> DataFrame:
    scored = TreeModel.load(df.sparkSession, model_dir).transform(df)
    return checkpoint(
        scored.selectExpr(
            "row_no", "id", "surge", "split", "if(probs[1] > 0.5, 1, 0) AS predicted"
        )
    )


def _write_submission(predictions: DataFrame, output_dir: str) -> None:
    write_csv(
        predictions.where("split = 'public'").selectExpr("id", "predicted AS surge"),
        f"{output_dir}/submission",
    )


def train_surge_classifier(
    panel: DataFrame,
    indicators: Sequence[str],
    model_dir: str,
    output_dir: str,
    settings: BoostingSettings = SURGE_BOOSTING,
) -> DataFrame:
    """Fit and publish the pipeline and classifier, score all rows with the reloaded model, and write its report."""
    spark = panel.sparkSession
    pipeline = PanelFeaturePipeline.fit(panel, indicators)
    df, feature_cols = pipeline.transform(panel)
    df = df.withColumn(
        "split", F.when(F.expr(IS_LABELLED), holdout_split()).otherwise("public")
    )
    train_df = df.where("split IN ('fit', 'eval')")
    training_set = TrainingSet.of(
        train_df, ["row_no"], feature_cols, ["surge"], valid=F.col("split") == "eval"
    )
    with new_version(spark, model_dir) as version:
        fit_classifier(training_set, "surge", settings, SURGE_CLASSES).save(
            spark, version
        )
        pipeline.save(spark, version)

    predictions = _predict_labels(df, version)
    report = classification_report(
        predictions.where("split = 'valid'"), "surge", "predicted", by=["split"]
    )
    write_report(
        spark,
        output_dir,
        "validation",
        [row.asDict() for row in sorted(report.collect())],
    )
    return predictions


def run_surge_prediction(
    spark: SparkSession,
    labelled_csv: str,
    public_csv: str,
    model_dir: str,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Train a surge classifier on labelled CSV files with the 50 standard indicators, and score the public files."""
    panel = checkpoint(read_panel_csv(spark, labelled_csv, public_csv, multiline))
    predictions = train_surge_classifier(panel, INDICATORS, model_dir, output_dir)
    _write_submission(predictions, output_dir)
    return predictions.drop("surge")


def run_surge_training(
    spark: SparkSession,
    labelled_csv: str,
    model_dir: str,
    output_dir: str,
    indicators: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Train and save a surge classifier on the given indicators of any panel (default: all non-key columns)."""
    indicators = indicators or [
        name
        for name in panel_columns(spark, labelled_csv)
        if name not in PANEL_KEYS.names
    ]
    panel = fill_non_finite(
        read_panel_files(spark, labelled_csv, indicators, multiline), indicators
    )
    return train_surge_classifier(checkpoint(panel), indicators, model_dir, output_dir)


def run_surge_scoring(
    spark: SparkSession,
    public_csv: str,
    model_dir: str,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Score new CSV files using only a saved model; fail on missing indicators and report unused columns."""
    version = current_version(spark, model_dir)
    pipeline = PanelFeaturePipeline.load(spark, version)
    public = read_panel_files(
        spark,
        public_csv,
        pipeline.indicators,
        multiline,
        FIRST_PUBLIC_ROW,
        labelled=False,
    )
    used_cols = set(map(plain_name, public.columns))
    unused_cols = [
        name
        for name in panel_columns(spark, public_csv)
        if plain_name(name) not in used_cols
    ]
    write_report(spark, output_dir, "unused_columns", unused_cols)
    panel = public.withColumns(
        {"surge": F.lit(None).cast("int"), "split": F.lit("public")}
    )
    predictions = _predict_labels(
        pipeline.transform(checkpoint(fill_non_finite(panel, pipeline.indicators)))[0],
        version,
    )
    _write_submission(predictions, output_dir)
    return predictions

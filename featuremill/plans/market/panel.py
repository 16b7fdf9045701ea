"""Broker panel loading and row-level features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from featuremill.functions import signals
from featuremill.functions.arrays import array_mean
from featuremill.functions.rowwise import gaussian_weighted, row_pct_rank, row_std
from featuremill.operators.cleaning import fill_non_finite
from featuremill.operators.families import (
    column_families,
    family_stats,
    parse_metric_name,
    unpivot_metrics,
)
from featuremill.operators.joins import union_tables
from featuremill.operators.scaling import standard_scale
from featuremill.operators.splits import random_split
from featuremill.sources.csv_files import csv_columns, plain_name, read_csv
from featuremill.sources.schemas import (
    DOUBLE,
    INDICATORS,
    SCHEMAS,
    lag_column_names,
    drop_fields,
)
from featuremill.sources.tables import read_table, write_table

IS_LABELLED = "coalesce(surge IN (0, 1), false)"
FIRST_PUBLIC_ROW = 10**15
ABSORPTION_LAG_COLUMNS = lag_column_names("foreign", "absorb_pct", 20)
PANEL_KEYS = drop_fields(SCHEMAS["broker_flows"], INDICATORS)
SIGNAL_INPUTS = [
    name
    for name in INDICATORS
    if name not in [*ABSORPTION_LAG_COLUMNS[3:], "price", "volume"]
]

# An absorption ratio above this percentage counts towards a streak.
HIGH_ABSORPTION_THRESHOLD = 60

# The words that Chinese exports of the panel use for the label, the broker groups and the metrics.
CHINESE_WORDS = {
    "surge": "飆股",
    "foreign": "外資券商",
    "major": "主力券商",
    "strength": "買賣力",
    "absorb_pct": "吃貨比(%)",
    "turnover_pct": "成交力(%)",
}


def chinese_headers() -> dict[str, str]:
    """Map Chinese export headers, such as 外資券商_前3天分點買賣力, to standard column names."""
    headers = {CHINESE_WORDS["surge"]: "surge"}
    for name in INDICATORS:
        group, days, metric = parse_metric_name(name)
        if group is not None:
            lag_prefix = f"前{days}天" if days else ""
            headers[
                f"{CHINESE_WORDS[group]}_{lag_prefix}分點{CHINESE_WORDS[metric]}"
            ] = name
    return headers


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored panel, replacing missing and infinite indicator values with 0."""
    return fill_non_finite(read_table(spark, data_dir, "broker_flows"), INDICATORS)


def panel_columns(spark: SparkSession, path: str) -> list[str]:
    """List the columns in the panel CSV headers, mapping recognised headers to their standard names."""
    aliases = {
        **{name: name for name in SCHEMAS["broker_flows"].names},
        **chinese_headers(),
    }
    lookup = {plain_name(header): name for header, name in aliases.items()}
    return list(
        dict.fromkeys(
            lookup.get(plain_name(header), header)
            for header in csv_columns(spark, path)
        )
    )


def read_panel_files(
    spark: SparkSession,
    path: str,
    indicators: Sequence[str],
    multiline: bool,
    first_row: int = 0,
    labelled: bool = True,
) -> DataFrame:
    """Read raw panel CSV files. If ``row_no`` is absent, rows are numbered in file order from ``first_row``."""
    key_fields = PANEL_KEYS if labelled else drop_fields(PANEL_KEYS, ["surge"])
    schema = StructType(
        [*key_fields, *(StructField(name, DOUBLE) for name in indicators)]
    )
    return read_csv(
        spark, path, schema, multiline, chinese_headers(), "row_no", first_row
    )


def read_panel_csv(
    spark: SparkSession, labelled_csv: str, public_csv: str, multiline: bool = False
) -> DataFrame:
    """Union labelled and public (no ``surge``) CSV files into a cleaned standard panel, with public rows last."""
    labelled = read_panel_files(spark, labelled_csv, INDICATORS, multiline)
    public = read_panel_files(
        spark, public_csv, INDICATORS, multiline, FIRST_PUBLIC_ROW, labelled=False
    )
    return fill_non_finite(union_tables([labelled, public]), INDICATORS)


def run_panel_ingest(
    spark: SparkSession,
    labelled_csv: str,
    public_csv: str,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Load the broker panel from CSV files into a clean, typed ``panel`` table."""
    return write_table(
        read_panel_csv(spark, labelled_csv, public_csv, multiline),
        f"{output_dir}/panel",
    )


def lag_signals() -> dict[str, Column]:
    """Return momentum, reversal, volatility, rank and streak expressions for a cleaned panel, keyed by name."""

    def get_lag_columns(group: str, metric: str, n_lags: int) -> list[Column]:
        return [F.col(name) for name in lag_column_names(group, metric, n_lags)]

    strength = get_lag_columns("foreign", "strength", 5)
    major_strength = get_lag_columns("major", "strength", 2)
    absorption = get_lag_columns("foreign", "absorb_pct", 3)
    turnover = get_lag_columns("foreign", "turnover_pct", 5)
    ranks = row_pct_rank(lag_column_names("major", "absorb_pct", 5))
    return {
        "momentum": signals.momentum(strength[0], strength[2]),
        "acceleration": signals.acceleration(*strength[:3]),
        "weighted": gaussian_weighted(lag_column_names("foreign", "strength", 10)),
        "flip": signals.sign_flip(*major_strength),
        "direction_change": signals.direction_change(*major_strength),
        "volatility": row_std(lag_column_names("major", "turnover_pct", 5)),
        "jump_ratio": signals.jump_ratio(turnover[0], turnover[1:]),
        "absorb_ranks": ranks,
        "absorb_rank_mean": array_mean(ranks),
        "interaction": absorption[0] * strength[0],
        "bull_pattern": signals.monotone_run(strength[2::-1]),
        "absorb_streak": signals.all_above(absorption, HIGH_ABSORPTION_THRESHOLD),
        "buy_days": signals.count_above(strength),
        "lag_products": signals.lag_products(F.col("foreign_strength"), strength),
        "delta_ratio": signals.delta_ratio(strength[0], strength[1]),
    }


def with_row_features(
    panel: DataFrame, indicators: Sequence[str] = tuple(INDICATORS)
) -> tuple[DataFrame, list[str]]:
    """Add model-ready lag signals to a cleaned panel if their inputs exist; return it with all feature names."""
    if not set(SIGNAL_INPUTS) <= set(indicators):
        return panel, list(indicators)
    features = lag_signals()
    return fill_non_finite(panel.withColumns(features), ["jump_ratio"]), [
        *indicators,
        *features,
    ]


def holdout_split() -> Column:
    """Assign 25% of rows to ``valid``, 25% of the remainder to ``eval``, and the rest to ``fit``."""
    return random_split(["row_no"], {"valid": 0.25, "eval": 0.25}, rest="fit")


def market_lag_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and reversal signals for each row."""
    return read_panel(spark, data_dir).select(
        "row_no", *(expr.alias(name) for name, expr in lag_signals().items())
    )


def market_family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise summary statistics for each family of similarly named indicators."""
    return family_stats(
        read_panel(spark, data_dir), ["row_no"], column_families(INDICATORS)
    )


def market_unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw panel to long format, parsing broker group, lag in days and metric from the column names."""
    return unpivot_metrics(
        read_table(spark, data_dir, "broker_flows"), ["row_no"], INDICATORS
    )


def market_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each row's 20 foreign absorption ratios with a scaler fitted on the labelled rows."""
    panel = read_panel(spark, data_dir)
    scaled = standard_scale(panel.where(IS_LABELLED), ABSORPTION_LAG_COLUMNS).transform(
        panel
    )
    return scaled.selectExpr("row_no", *ABSORPTION_LAG_COLUMNS)


def market_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the labelled rows for fitting, early stopping and validation."""
    labelled = read_table(spark, data_dir, "broker_flows").where("surge IN (0, 1)")
    return labelled.select("row_no", "id", "surge", holdout_split().alias("split"))

"""Column names and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DOUBLE_ARRAY = ArrayType(DoubleType())

# Racket sensors: the accelerometer (a) and the gyroscope (g) have three axes each.
SIGNALS = {"a": ["ax", "ay", "az"], "g": ["gx", "gy", "gz"]}
CHANNELS = [*SIGNALS["a"], *SIGNALS["g"]]
SEGMENT_KEYS = ["unique_id", "segment"]

# The 34 segment features, in the column order of the feature files.
FEATURES = [
    *(
        f"{channel}_{statistic}"
        for statistic in ("mean", "var", "rms")
        for channel in CHANNELS
    ),
    *(
        f"{signal}_{statistic}"
        for signal in SIGNALS
        for statistic in ("max", "mean", "min")
    ),
    *(
        f"{signal}_{statistic}"
        for statistic in ("fft", "psd", "kurt", "skewn", "entropy")
        for signal in SIGNALS
    ),
]

# Class labels for each player trait, in the order used by probability arrays.
TRAIT_CLASSES = {
    "gender": [1, 2],
    "hold_racket_handed": [1, 2],
    "play_years": [0, 1, 2],
    "level": [2, 3, 4, 5],
}
TRAITS = list(TRAIT_CLASSES)

# Weather columns of the daily plant report, followed by the report columns that no job uses.
READINGS = (
    "temperature t_max t_min td_dew_point rh rh_min precp ws ws_gust wd stn_pres stn_pres_max stn_pres_min "
    "sunshine irradiance cloud visibility"
).split()
UNUSED_REPORT_COLUMNS = (
    "x_date stn_pres_max_time stn_pres_min_time t_max_time t_min_time rh_min_time ws_gust_time"
).split()


def lag_column_names(group: str, metric: str, days: int) -> list[str]:
    """Return the column names for a broker group's metric at lags of 1 to ``days`` days."""
    return [f"{group}_d{day}_{metric}" for day in range(1, days + 1)]


# The 50 indicators of the broker panel, in table order.
INDICATORS = [
    "foreign_strength",
    *lag_column_names("foreign", "strength", 10),
    *lag_column_names("foreign", "absorb_pct", 20),
    *lag_column_names("foreign", "turnover_pct", 5),
    *lag_column_names("major", "strength", 2),
    *lag_column_names("major", "turnover_pct", 5),
    *lag_column_names("major", "absorb_pct", 5),
    "price",
    "volume",
]


def struct(**types: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def drop_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return ``schema`` without the named fields."""
    dropped = set(names)
    return StructType([field for field in schema if field.name not in dropped])


SCHEMAS = {
    "swing_samples": struct(
        unique_id=LONG, sample_idx=LONG, **dict.fromkeys(CHANNELS, LONG)
    ),
    "swing_files": struct(file_no=LONG, file_path=STRING, body=STRING),
    "swing_segments": struct(
        unique_id=LONG, segment=INT, dataset=STRING, **dict.fromkeys(FEATURES, DOUBLE)
    ),
    "swing_info": struct(unique_id=LONG, player_id=LONG, **dict.fromkeys(TRAITS, INT)),
    "swing_scores": struct(
        unique_id=LONG, segment=INT, trait=STRING, model_name=STRING, probs=DOUBLE_ARRAY
    ),
    "net_layers": struct(layer_no=LONG, weights=DOUBLE_ARRAY, bias=DOUBLE_ARRAY),
    "broker_flows": struct(
        row_no=LONG, id=STRING, surge=INT, **dict.fromkeys(INDICATORS, DOUBLE)
    ),
    "solar_days": struct(
        id=LONG,
        dataset=STRING,
        obs_date=STRING,
        **dict.fromkeys(["lat", "lon", "angle", "capacity"], DOUBLE),
        **dict.fromkeys(["site", "panel", *READINGS, *UNUSED_REPORT_COLUMNS], STRING),
        generation=DOUBLE,
    ),
    "solar_template": struct(id=LONG, generation=DOUBLE),
    "solar_forecasts": struct(
        forecast_id=LONG, id=LONG, issued_at=TimestampNTZType(), predicted=DOUBLE
    ),
    "span_texts": struct(
        text_id=LONG, text=STRING, selected_text=STRING, sentiment=STRING
    ),
    "span_scores": struct(
        text_id=LONG,
        predicted_text=STRING,
        start_probs=DOUBLE_ARRAY,
        end_probs=DOUBLE_ARRAY,
    ),
    "span_encoder": struct(model_no=LONG, onnx=BinaryType()),
}

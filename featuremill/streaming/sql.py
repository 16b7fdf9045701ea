"""DuckDB reference queries that tests compare against the streaming tables once all input is processed."""

from featuremill.plans.scores.sql import MEAN_PROBS, VOTES
from featuremill.plans.sensor.sql import (
    COMPLETE_SAMPLES,
    DELIVERED_FEATURES,
    LATEST_FILES,
    each,
)
from featuremill.plans.solar.sql import (
    LATEST_FORECASTS,
    DATED_REPORTS,
    WEATHER_FEATURES,
)
from featuremill.sources.schemas import CHANNELS, FEATURES

FILE_FEATURES = f"""
SELECT unique_id, segment, file_no, {each("#", FEATURES)}
FROM ({DELIVERED_FEATURES}) JOIN ({LATEST_FILES}) USING (unique_id)
"""

RECORDING_SUMMARY = f"""
SELECT unique_id, count(*) AS n_samples, max(sample_idx) AS last_sample_idx, {each("avg(#) AS #_mean", CHANNELS)},
  {each("max(#) AS #_max, avg(#) AS #_mean, min(#) AS #_min", "ag")}
FROM (SELECT *, {each("abs(#x + #y + #z)::DOUBLE AS #", "ag")} FROM ({COMPLETE_SAMPLES})) GROUP BY unique_id
"""

POOLED_SCORES = f"""
SELECT unique_id, trait, sum(n_models)::BIGINT AS n_scores, count(*) AS n_segments, {MEAN_PROBS} AS probs
FROM ({VOTES}) GROUP BY unique_id, trait
"""

PLANT_DAY_FEATURES = f"""
SELECT id, lat, lon, obs_day, terms.* EXCLUDE (id)
FROM ({DATED_REPORTS}) JOIN ({WEATHER_FEATURES}) AS terms USING (id)
WHERE isfinite(lat) AND isfinite(lon) AND obs_day IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY lat, lon, obs_day)
"""

FORECAST_RESIDUALS = f"""
SELECT id, forecast_id, issued_at, predicted, generation, predicted - generation AS residual
FROM ({LATEST_FORECASTS}) LEFT JOIN (FROM solar_days WHERE isfinite(generation)) USING (id)
"""

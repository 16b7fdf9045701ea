"""Reference DuckDB SQL for the exactly specified solar queries, written for clarity and used as a test oracle."""

from featuremill.plans.sensor.sql import FINITE, each
from featuremill.sources.schemas import READINGS

_PARSE_READING = r"""
CASE WHEN regexp_full_match(#, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim(#)::DOUBLE
  WHEN # IN ('X', 'T', '/', '...') THEN 0 END
"""
_PLANT_NUMERIC_COLUMNS = ["lat", "lon", "angle", "capacity"]

NUMERIC_REPORTS = f"""
SELECT * REPLACE ({each(FINITE, [*_PLANT_NUMERIC_COLUMNS, "generation"])}, {each(f"coalesce({_PARSE_READING}, 0) AS #", READINGS)})
FROM solar_days
"""

DATED_REPORTS = """
SELECT *, CASE WHEN regexp_full_match(obs_date, '[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}')
  THEN try_cast(replace(obs_date, '/', '-') AS DATE) END AS obs_day
FROM solar_days
"""

CALENDAR_FEATURES = f"""
SELECT id, obs_day, epoch(obs_day)::BIGINT AS epoch_seconds,
  {each("#(obs_day)::INT AS #_no", ["year", "quarter", "month"])}, day(obs_day)::INT AS day_of_month,
  dayofyear(obs_day)::INT AS day_of_year, weekofyear(obs_day)::INT AS iso_week,
  (isodow(obs_day) - 1)::INT AS weekday_no, dayname(obs_day) AS day_name, (isodow(obs_day) > 5)::INT AS is_weekend,
  day(obs_day) = 1 AS is_month_start, day(obs_day + 1) = 1 AS is_month_end, '334441112223'[month_no] AS season,
  ['Winter', 'Spring', 'Summer', 'Autumn'][season::INT] AS season_south
FROM ({DATED_REPORTS})
"""

WEATHER_FEATURES = f"""
WITH readings AS (
  SELECT id, CASE WHEN isfinite(angle) THEN angle END AS z, {each(f"{_PARSE_READING} AS #", READINGS)} FROM solar_days),
terms AS (
  SELECT id, cos(radians(z)) AS cos_angle, td_dew_point / nullif(temperature, 0) AS dew_ratio, rh * precp AS rh_precp,
    rh_min * precp AS rh_min_precp, rh_min * ws AS rh_min_ws,
    CASE WHEN z <= 90 THEN 1 / (cos_angle + 0.50572 * pow(96.07995 - z, -1.6364)) END AS airmass,
    airmass * stn_pres_min * 100 / 101325 AS airmass_abs, airmass_abs * precp AS airmass_precp,
    exp(0.07 * td_dew_point - 0.075) AS dew_water
  FROM readings)
SELECT coalesce(COLUMNS(*), 0) FROM terms
"""

SCALED_SPLITS = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY id) AS place, count(*) OVER (PARTITION BY dataset) AS n
  FROM ({NUMERIC_REPORTS})),
splits AS (
  SELECT *, CASE WHEN dataset != 'train' THEN 'test' WHEN place <= 85 * n // 100 THEN 'fit'
    WHEN place <= 85 * n // 100 + (n - 85 * n // 100) // 2 THEN 'valid' ELSE 'calibration' END AS split
  FROM numbered),
bounds AS (
  SELECT {each("min(#) AS #_low, max(#) AS #_high", [*_PLANT_NUMERIC_COLUMNS, *READINGS])} FROM splits WHERE split = 'fit')
SELECT id, split, {each("(# - #_low) / coalesce(nullif(#_high - #_low, 0), 1) AS #", [*_PLANT_NUMERIC_COLUMNS, *READINGS])}
FROM splits, bounds
"""

SITE_HISTORY = f"""
SELECT id, site, {each("lag(generation, #, 0) OVER series AS lag_#", [1, 2, 3])},
  CASE WHEN row_number() OVER series >= 10 THEN avg(generation) OVER recent END AS rolling_mean,
  CASE WHEN row_number() OVER series >= 10 THEN sum(generation) OVER recent END AS rolling_sum
FROM ({NUMERIC_REPORTS}) WHERE dataset = 'train'
WINDOW series AS (PARTITION BY site ORDER BY id), recent AS (series ROWS 9 PRECEDING)
"""

READING_QUALITY = rf"""
SELECT site, reading, count(*) FILTER (regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS n_numbers,
  count(*) FILTER (text IN ('X', 'T', '/', '...')) AS n_markers, count(text) - n_numbers - n_markers AS n_junk,
  count(*) - count(text) AS n_nulls
FROM solar_days UNPIVOT INCLUDE NULLS (text FOR reading IN ({each("#", READINGS)})) GROUP BY site, reading
"""

LATEST_FORECASTS = """
SELECT * FROM solar_forecasts WHERE isfinite(predicted)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY issued_at DESC NULLS LAST, forecast_id DESC) = 1
"""

FORECAST_METRICS = f"""
SELECT if(grouping(site) = 1, 'all', 'site') AS scope, site, count(*) AS n_pairs,
  sqrt(avg((predicted - generation) ^ 2)) AS rmse, 1 - rmse ^ 2 / nullif(var_pop(generation), 0) AS r2
FROM ({LATEST_FORECASTS}) JOIN solar_days USING (id) WHERE isfinite(generation) GROUP BY ROLLUP (site)
"""

"""DuckDB reference SQL for the market queries with exact results. Written for clarity; tests compare against it."""

from featuremill.plans.sensor.sql import FINITE, each
from featuremill.sources.schemas import INDICATORS, lag_column_names

CLEAN_PANEL = f"SELECT row_no, id, surge, {each(FINITE, INDICATORS)} FROM broker_flows"

LAG_FEATURES = f"""
WITH lists AS (
  SELECT row_no, foreign_strength AS today, major_d1_strength AS m1, major_d2_strength AS m2,
    [{each("#", lag_column_names("foreign", "strength", 10))}] AS s, [{each("#", lag_column_names("foreign", "absorb_pct", 3))}] AS a,
    [{each("#", lag_column_names("foreign", "turnover_pct", 5))}] AS t,
    [{each("#", lag_column_names("major", "turnover_pct", 5))}] AS major_turnover,
    [{each("#", lag_column_names("major", "absorb_pct", 5))}] AS major_absorb,
    [exp(-(i - 6) * (i - 6) / 8) FOR i IN range(1, 11)] AS bell
  FROM ({CLEAN_PANEL}))
SELECT row_no, s[1] - s[3] AS momentum, s[1] - 2 * s[2] + s[3] AS acceleration,
  list_dot_product(s, bell) / list_sum(bell) AS weighted, (m1 > 0 AND m2 < 0) OR (m1 < 0 AND m2 > 0) AS flip,
  sign(m1) != sign(m2) AS direction_change, list_stddev_samp(major_turnover) AS volatility,
  t[1] / nullif(list_avg(t[2:5]) + 1e-6, 0) AS jump_ratio,
  [(len([y FOR y IN major_absorb IF y < x]) + len([y FOR y IN major_absorb IF y <= x]) + 1) / 10 FOR x IN major_absorb]
    AS absorb_ranks,
  0.6::DOUBLE AS absorb_rank_mean, a[1] * s[1] AS interaction, (s[3] < s[2] AND s[2] < s[1])::INT AS bull_pattern,
  (list_min(a) > 60)::INT AS absorb_streak, len([x FOR x IN s[1:5] IF x > 0])::INT AS buy_days,
  [today * x FOR x IN s[1:5]] AS lag_products, (s[1] - s[2]) / (abs(s[2]) + 1e-6) AS delta_ratio
FROM lists
"""

_FAMILY_VALUES = " UNION ALL ".join(
    f"SELECT row_no, {family_no} AS family_no, list_value(*COLUMNS('{suffix}$')) AS members FROM ({CLEAN_PANEL})"
    for family_no, suffix in enumerate(["_strength", "_absorb_pct", "_turnover_pct"], 1)
)
FAMILY_STATS = f"""
SELECT row_no, family_no, len(members)::INT AS n_columns, list_avg(members) AS family_mean,
  {each("list_#(members) AS family_#", ["sum", "median", "max", "min"])}, list_stddev_samp(members) AS family_std
FROM ({_FAMILY_VALUES})
"""

LONG_PANEL = f"""
SELECT row_no, column_name, CASE WHEN contains(column_name, '_') THEN split_part(column_name, '_', 1) END broker_group,
  coalesce(try_cast(regexp_extract(column_name, '_d([0-9]+)_', 1) AS INT), 0) AS days_back,
  regexp_replace(column_name, '^[^_]*_(d[0-9]+_)?', '') AS metric, metric_value
FROM broker_flows UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN ({each("#", INDICATORS)}))
"""

_PROFILE = lag_column_names("foreign", "absorb_pct", 20)
STANDARDISED_PROFILES = f"""
WITH panel AS ({CLEAN_PANEL}),
moments AS (
  SELECT {each("avg(#) AS #_mean, if(min(#) = max(#), 1, stddev_pop(#)) AS #_unit", _PROFILE)}
  FROM panel WHERE surge IN (0, 1))
SELECT row_no, {each("(# - #_mean) / #_unit AS #", _PROFILE)} FROM panel, moments
"""

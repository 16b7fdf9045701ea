"""Reference DuckDB SQL for the exactly specified sensor queries, written for clarity and used as a test oracle."""

from featuremill.sources.schemas import CHANNELS, FEATURES, TRAITS


def each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


FINITE = "CASE WHEN isfinite(#) THEN # ELSE 0 END AS #"

COMPLETE_SAMPLES = f"SELECT DISTINCT * FROM swing_samples WHERE {each('# IS NOT NULL', CHANNELS, ' AND ')}"
CLEAN_SEGMENTS = (
    f"SELECT unique_id, segment, dataset, {each(FINITE, FEATURES)} FROM swing_segments"
)
LABELLED_SEGMENTS = f"""
SELECT * FROM ({CLEAN_SEGMENTS}) JOIN (SELECT DISTINCT * FROM swing_info) USING (unique_id) WHERE dataset = 'train'
"""

LATEST_FILES = r"""
SELECT string_split(string_split(file_path, '/')[-1], '.')[1]::BIGINT AS unique_id, max(file_no) AS file_no,
  arg_max(body, file_no) AS body
FROM swing_files WHERE regexp_full_match(string_split(file_path, '/')[-1], '[0-9]{1,18}\.txt') GROUP BY unique_id
"""

PARSED_SAMPLES = rf"""
WITH lines AS (
  SELECT unique_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ' ')[1:6] AS fields
  FROM (SELECT unique_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM ({LATEST_FILES})))
SELECT unique_id, row_number() OVER (PARTITION BY unique_id ORDER BY line_no) - 1 AS sample_idx,
  {", ".join(f"fields[{position}]::BIGINT AS {name}" for position, name in enumerate(CHANNELS, 1))}
FROM lines
WHERE line_no > 1 AND len([field FOR field IN fields IF regexp_full_match(field, '[+-]?[0-9]{{1,18}}')]) = 6
"""


def _segmentation_ctes(samples_sql: str) -> str:
    """Build the CTEs ``segmented`` (one row per sample) and ``spectrum`` (one row per frequency bin)."""
    return f"""
numbered AS (
  SELECT *, abs(ax + ay + az)::DOUBLE AS a, abs(gx + gy + gz)::DOUBLE AS g, count(*) OVER (PARTITION BY unique_id) AS n,
    row_number() OVER (PARTITION BY unique_id ORDER BY sample_idx) - 1 AS place
  FROM ({samples_sql})),
segmented AS (
  SELECT *, len([j FOR j IN range(1, 27) IF floor(j * (n / 27::DOUBLE)) <= place])::INT AS segment
  FROM numbered WHERE n >= 54),
means AS (
  SELECT unique_id, segment, 1::BIGINT << (length(bin(n)) - 1) AS bins, avg(a) AS a, avg(g) AS g
  FROM segmented GROUP BY ALL),
spectrum AS (
  SELECT unique_id, bins, k, {each("sum(# * cos(angle)) AS #_re, -sum(# * sin(angle)) AS #_im", "ag")}
  FROM (SELECT *, 2 * pi() * (k * segment % bins) / bins AS angle FROM (SELECT *, unnest(range(bins)) AS k FROM means))
  GROUP BY ALL)
"""


def _features(samples_sql: str, legacy: bool = False) -> str:
    def root_mean_sql(term: str, suffix: str) -> str:
        mean = (
            f"avg(CASE WHEN is_first THEN # ELSE {term} END)"
            if legacy
            else f"avg({term})"
        )
        return each(
            f"CASE WHEN round({mean}, 11) >= 0 THEN sqrt(abs({mean})) END AS #_{suffix}",
            CHANNELS,
        )

    gyro_spectrum_source = "a" if legacy else "g"
    return f"""
WITH {_segmentation_ctes(samples_sql)},
centred AS (
  SELECT *, place = min(place) OVER own AS is_first, {each("# - avg(#) OVER own AS #_gap", [*CHANNELS, "a", "g"])}
  FROM segmented WINDOW own AS (PARTITION BY unique_id, segment)),
statistics AS (
  SELECT unique_id, segment, {each("avg(#) AS #_mean", [*CHANNELS, "a", "g"])},
    {root_mean_sql("#_gap ^ 2", "var")}, {root_mean_sql("# ^ 2", "rms")}, {each("max(#) AS #_max, min(#) AS #_min", "ag")},
    {each("avg(#_gap ^ 4) / nullif(avg(#_gap ^ 2), 0) ^ 2 AS #_kurt", "ag")},
    {each(("sum" if legacy else "avg") + "(#_gap ^ 3) / nullif(avg(#_gap ^ 2), 0) ^ 1.5 AS #_skewn", "ag")}
  FROM centred GROUP BY ALL),
bins AS (
  SELECT unique_id, (k // (bins // 27))::INT AS segment, a_re, sqrt(a_re ^ 2 + a_im ^ 2) AS a,
    {gyro_spectrum_source}_re AS g_re, sqrt(spectrum.{gyro_spectrum_source}_re ^ 2 + {gyro_spectrum_source}_im ^ 2) AS g
  FROM spectrum),
shares AS (
  SELECT *, {each("# / sum(#) OVER (PARTITION BY unique_id, segment) AS #_share", "ag")},
    {each("max(#) OVER (PARTITION BY unique_id) AS #_peak", "ag")}
  FROM bins),
bands AS (
  SELECT unique_id, segment, {each("avg(#_re) AS #_fft, avg(# ^ 2) AS #_psd", "ag")},
    {each("avg(CASE WHEN # > 0 THEN #_share * ln(#_share) WHEN #_peak > 0 THEN 0 END) AS #_entropy", "ag")}
  FROM shares GROUP BY ALL)
SELECT unique_id, segment, {each("#", FEATURES)} FROM statistics JOIN bands USING (unique_id, segment)
"""


SEGMENT_FEATURES = _features(COMPLETE_SAMPLES)
LEGACY_FEATURES = _features(COMPLETE_SAMPLES, legacy=True)
DELIVERED_FEATURES = _features(PARSED_SAMPLES)

RECORDING_SPECTRUM = (
    f"WITH {_segmentation_ctes(COMPLETE_SAMPLES)} SELECT * EXCLUDE (bins) FROM spectrum"
)

REJECTED_RECORDINGS = f"""
WITH {_segmentation_ctes(COMPLETE_SAMPLES)},
stuck AS (SELECT unique_id FROM segmented GROUP BY unique_id, segment HAVING min(a) = max(a) OR min(g) = max(g))
SELECT unique_id, count(place) AS n_samples,
  CASE WHEN count(place) < 54 THEN 'too_short' WHEN max(a) = 0 OR max(g) = 0 THEN 'empty_spectrum'
    WHEN unique_id IN (SELECT unique_id FROM stuck) THEN 'constant_segment' END AS reason
FROM (SELECT DISTINCT unique_id FROM swing_samples) LEFT JOIN numbered USING (unique_id)
GROUP BY unique_id HAVING reason IS NOT NULL
"""

IMPACT_SOFT_LABELS = f"""
WITH flagged AS (
  SELECT unique_id, sample_idx, row_number() OVER (PARTITION BY unique_id ORDER BY sample_idx) AS place,
    (abs(ax + ay + az) = max(abs(ax + ay + az)) OVER (PARTITION BY unique_id))::INT AS is_event
  FROM ({COMPLETE_SAMPLES})),
measured AS (
  SELECT *, sum(is_event) OVER own AS events, abs(place - max(place * is_event) OVER own) AS gap
  FROM flagged WINDOW own AS (PARTITION BY unique_id))
SELECT unique_id, sample_idx, is_event,
  CASE WHEN events = 1 AND gap <= 45 THEN 100 * exp(-gap * gap / 450) / (15 * sqrt(2 * pi())) ELSE 0 END AS soft_label
FROM measured
"""

MERGED_SAMPLES = f"""
WITH delivered AS ({PARSED_SAMPLES})
SELECT *, 'delivered' AS origin FROM delivered
UNION ALL SELECT DISTINCT *, 'stored' FROM swing_samples ANTI JOIN delivered USING (unique_id)
"""

UPSERTED_FEATURES = f"""
WITH delivered AS ({DELIVERED_FEATURES})
SELECT unique_id, segment, 'delivered' AS origin, {each("#", FEATURES)} FROM delivered
UNION ALL
SELECT unique_id, segment, 'stored', {each("#", FEATURES)} FROM swing_segments ANTI JOIN delivered USING (unique_id)
"""

FEATURE_FILE_ROWS = f"""
SELECT unique_id, (row_number() OVER (PARTITION BY unique_id ORDER BY segment) - 1)::INT AS row_idx,
  {each("#", FEATURES)}
FROM swing_segments
"""

ATTACHED_LABELS = f"""
SELECT unique_id, segment, player_id, {each("#", TRAITS)},
  {each("CASE WHEN # IS NOT NULL THEN dense_rank() OVER (ORDER BY # NULLS LAST) - 1 END::INT AS #_code", TRAITS)},
  {each("#", FEATURES)}
FROM ({LABELLED_SEGMENTS})
"""

LABEL_CENSUS = f"""
SELECT trait, label, count(DISTINCT unique_id) AS n_recordings, count(DISTINCT player_id) AS n_players,
  count(label) OVER (PARTITION BY trait) AS n_classes
FROM ({each("SELECT unique_id, player_id, '#' AS trait, # AS label FROM swing_info", TRAITS, " UNION ALL ")})
GROUP BY trait, label
"""

UNMATCHED_RECORDINGS = """
SELECT unique_id, 'metadata' AS missing, count(*) AS n_segments
FROM swing_segments ANTI JOIN swing_info USING (unique_id) GROUP BY unique_id
UNION SELECT unique_id, 'features', 0 FROM swing_info ANTI JOIN swing_segments USING (unique_id)
"""

CLASS_WEIGHTS = f"""
WITH labelled AS ({LABELLED_SEGMENTS})
SELECT *, count(*) OVER own / (count(DISTINCT label) OVER own * count(*) OVER (PARTITION BY trait, label)) AS weight
FROM ({each("SELECT unique_id, segment, '#' AS trait, # AS label FROM labelled", TRAITS, " UNION ALL ")})
WHERE label IS NOT NULL WINDOW own AS (PARTITION BY trait)
"""

DERIVED_TERMS = f"""
SELECT unique_id, segment, {each("sqrt(#x_mean ^ 2 + #y_mean ^ 2 + #z_mean ^ 2) AS #_mean_norm", "ag")},
  {each("sqrt(#x_var ^ 2 + #y_var ^ 2 + #z_var ^ 2) AS #_var_norm", "ag")},
  sqrt(ax_rms ^ 2 + ay_rms ^ 2 + az_rms ^ 2) AS a_rms_norm, a_max - a_min AS a_range, g_max - g_min AS g_range,
  gy_mean * gz_mean AS gy_gz, gy_mean * ax_var AS gy_ax_var, gz_mean * ax_var AS gz_ax_var
FROM ({CLEAN_SEGMENTS})
"""

_WINDOW_SIZES = [*range(49, 58), 60, 61, 67]
ROLLING_PRIOR = f"""
SELECT unique_id, segment, player_id,
  {each("avg(gz_mean) OVER last_# AS mean_#, stddev_samp(gz_mean) OVER last_# AS std_#", _WINDOW_SIZES)}
FROM ({CLEAN_SEGMENTS}) JOIN (SELECT DISTINCT * FROM swing_info WHERE player_id IS NOT NULL) USING (unique_id)
WINDOW series AS (PARTITION BY player_id ORDER BY unique_id, segment),
  {each("last_# AS (series ROWS BETWEEN # PRECEDING AND 1 PRECEDING)", _WINDOW_SIZES)}
"""

MINMAX_SCALED = f"""
WITH segments AS ({CLEAN_SEGMENTS}),
bounds AS (SELECT {each("min(#) AS #_low, max(#) AS #_high", FEATURES)} FROM segments WHERE dataset = 'train')
SELECT unique_id, segment, dataset, {each("(# - #_low) / coalesce(nullif(#_high - #_low, 0), 1) AS #", FEATURES)}
FROM segments, bounds
"""

LAG_TENSOR = f"""
WITH weighted AS (
  SELECT unique_id, segment, [{each("#", FEATURES)}] AS own, [exp(-(i - 17) * (i - 17) / 8) FOR i IN range(34)] AS bell,
    own || [list_dot_product(own, bell) / list_sum(bell)] AS extended, extended || [list_avg(extended)] AS vector
  FROM ({CLEAN_SEGMENTS})),
stacks AS (
  SELECT unique_id, segment,
    flatten([{each("coalesce(lag(vector, #) OVER series, [0::DOUBLE FOR i IN range(36)])", range(11))}]) AS stacked
  FROM weighted WINDOW series AS (PARTITION BY unique_id ORDER BY segment))
SELECT *, [[stacked[33 * t + c + 1]::FLOAT FOR t IN range(12)] FOR c IN range(33)] AS tensor FROM stacks
"""

"""DuckDB reference SQL for the score queries with exact results. Written for clarity; tests compare against it."""

VALID_SCORES = """
SELECT DISTINCT swing_scores.*, lowest, width
FROM swing_scores JOIN (VALUES ('gender', 1, 2), ('hold_racket_handed', 1, 2), ('play_years', 0, 3), ('level', 2, 4))
  AS traits(trait, lowest, width) USING (trait)
WHERE len(probs) = width AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = width
"""

MEAN_PROBS = (
    "[avg(probs[1]), avg(probs[2]), avg(probs[3]), avg(probs[4])][1:max(width)]"
)

VOTES = f"""
SELECT unique_id, segment, trait, lowest, width, count(*)::INT AS n_models, {MEAN_PROBS} AS probs
FROM ({VALID_SCORES}) GROUP BY ALL
"""


def _join_labels_sql(scores_sql: str) -> str:
    return f"""
SELECT scores.*, CASE trait WHEN 'gender' THEN gender WHEN 'level' THEN level WHEN 'play_years' THEN play_years
  ELSE hold_racket_handed END AS label
FROM ({scores_sql}) AS scores JOIN (SELECT DISTINCT * FROM swing_info) USING (unique_id)
WHERE label BETWEEN lowest AND lowest + width - 1
"""


def _explode_classes_sql(scores_sql: str) -> str:
    return f"SELECT *, unnest(probs) AS p, unnest(range(lowest, lowest + width)) AS class FROM ({_join_labels_sql(scores_sql)})"


def _auc_sql(class_probs_sql: str, keys: str) -> str:
    """Build SQL that computes the AUC from the sum of the positives' mid-ranks."""
    return f"""
SELECT {keys}, count(*) FILTER (class = label) AS n_pos, count(*) FILTER (class != label) AS n_neg,
  (sum(mid_rank) FILTER (class = label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (
  SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY p) + (count(*) OVER (PARTITION BY {keys}, p) - 1) / 2 AS mid_rank
  FROM ({class_probs_sql}))
GROUP BY {keys}
"""


def _best_instance_sql(scores_sql: str, keys: str, tolerance: float) -> str:
    return f"""
SELECT * EXCLUDE (p, total, peak) FROM (
  SELECT *, sum(p) OVER own AS total, max(p) OVER own AS peak
  FROM (SELECT *, unnest(probs) AS p, unnest(range(lowest, lowest + width))::INT AS chosen_class FROM ({scores_sql}))
  WINDOW own AS (PARTITION BY {keys}, chosen_class))
QUALIFY total >= max(total) OVER (PARTITION BY {keys}) - {tolerance} AND p >= peak - {tolerance}
"""


def _first_per_key_sql(candidates_sql: str, keys: str) -> str:
    return f"FROM ({candidates_sql}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY chosen_class, segment) = 1"


SOFT_VOTE = f"SELECT unique_id, segment, trait, n_models, probs FROM ({VOTES})"

_SHEET_COLUMNS = [
    ("gender", "gender", 1),
    ("hold_racket_handed", "hold_racket_handed", 1),
    *((f"play_years_{label}", "play_years", label + 1) for label in range(3)),
    *((f"level_{label}", "level", label - 1) for label in range(2, 6)),
]
_SHEET_MEANS = ", ".join(
    f"round_even(avg(probs[{position}]) FILTER (trait = '{trait}') * 1e6, 0) / 1e6 AS {name}"
    for name, trait, position in _SHEET_COLUMNS
)
RESULT_SHEET = f"""
SELECT unique_id, {_SHEET_MEANS}
FROM (SELECT DISTINCT unique_id FROM swing_scores) LEFT JOIN ({VOTES}) USING (unique_id) GROUP BY unique_id
"""

EXTREME_POOLING = f"""
SELECT unique_id, trait, model_name, count(*) AS n_segments,
  1 - if(avg(probs[1]) > 0.5, max(probs[1]), min(probs[1])) AS score,
  1 - if(first_value(avg(probs[1])) OVER (PARTITION BY trait, model_name ORDER BY unique_id) > 0.5,
    max(probs[1]), min(probs[1])) AS legacy_score
FROM ({VALID_SCORES}) WHERE width = 2 GROUP BY unique_id, trait, model_name
"""

_RECORDING_MODEL_KEYS = "unique_id, trait, model_name"
BEST_INSTANCE_POOLING = f"""
SELECT {_RECORDING_MODEL_KEYS}, chosen_class, segment AS best_segment, probs
FROM ({_first_per_key_sql(_best_instance_sql(VALID_SCORES, _RECORDING_MODEL_KEYS, 0), _RECORDING_MODEL_KEYS)}) WHERE width > 2
"""

BINARY_AUC = f"""
SELECT *, avg(auc) OVER (PARTITION BY trait) AS mean_auc
FROM ({_auc_sql(f"FROM ({_explode_classes_sql(VALID_SCORES)}) WHERE width = 2 AND class = 2", "trait, model_name")})
"""

PER_CLASS_AUC = f"""
SELECT trait, model_name, class::INT AS label, n_pos, n_neg, auc
FROM ({_auc_sql(_explode_classes_sql(VALID_SCORES), "trait, model_name, class")})
"""

MULTICLASS_AUC = f"""
SELECT trait, model_name, n_pos AS n_scores, auc AS auc_micro, auc_macro
FROM ({_auc_sql(f"FROM ({_explode_classes_sql(VALID_SCORES)}) WHERE width > 2", "trait, model_name")})
JOIN (SELECT trait, model_name, avg(auc) AS auc_macro FROM ({PER_CLASS_AUC}) GROUP BY ALL) USING (trait, model_name)
"""

LOG_LOSS = f"""
SELECT trait, model_name, count(*) AS n_scores, avg(-ln(greatest(probs[label - lowest + 1], 1e-15))) AS log_loss
FROM ({_join_labels_sql(VALID_SCORES)}) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH guesses AS (
  SELECT *, list_position(probs, list_max(probs)) + lowest - 1 AS guess FROM ({_explode_classes_sql(VALID_SCORES)})),
classes AS (
  SELECT trait, model_name, class::VARCHAR AS entry,
    coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS precision_score,
    coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
    count(*) FILTER (label = class) AS support, avg((guess = label)::INT) AS accuracy
  FROM guesses GROUP BY trait, model_name, class HAVING bool_or(class IN (label, guess)))
FROM classes
UNION ALL
SELECT trait, model_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT,
  max(accuracy)
FROM classes GROUP BY trait, model_name
UNION ALL
SELECT trait, model_name, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
  weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY trait, model_name
"""

_POOLED_VOTES = _first_per_key_sql(
    _best_instance_sql(VOTES, "unique_id, trait", 1e-9), "unique_id, trait"
)
ENSEMBLE_RECORDING_AUC = f"""
SELECT trait, if(width = 2, n_pos + n_neg, n_pos) AS n_recordings, auc
FROM ({_auc_sql(f"FROM ({_explode_classes_sql(_POOLED_VOTES)}) WHERE width > 2 OR class = 2", "trait, width")})
"""

"""Reference DuckDB SQL for the exactly specified text queries, written for clarity and used as a test oracle."""

from featuremill.plans.sensor.sql import each


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\pZ\t-\r\x1c-\x1f\x85]+')"


def _lower_sql(text: str) -> str:
    """Build SQL to lowercase ``text``, special-casing dotted I and final sigma as DuckDB only maps single letters."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


LOCATED_SPANS = f"""
WITH cleaned AS (
  SELECT text_id, ' ' || coalesce(array_to_string({_split_words_sql("text")}, ' '), '') AS clean_text,
    coalesce(array_to_string({_split_words_sql("selected_text")}, ' '), '') AS clean_selected
  FROM span_texts),
found AS (SELECT *, nullif(instr(clean_text, nullif(clean_selected, '')), 0) - 1 AS place FROM cleaned)
SELECT text_id, clean_text, clean_selected, (place - (clean_text[place] = ' ')::INT)::INT AS span_start,
  (place + length(clean_selected))::INT AS span_end
FROM found
"""

WORD_JACCARD = f"""
WITH sets AS (
  SELECT text_id, list_distinct({_split_words_sql(_lower_sql("selected_text"))}) AS marked,
    list_distinct({_split_words_sql(_lower_sql("predicted_text"))}) AS guessed
  FROM span_texts JOIN (SELECT DISTINCT text_id, predicted_text FROM span_scores) USING (text_id))
SELECT text_id, (len(marked) + len(guessed) - list_unique(marked || guessed))::INT AS n_shared,
  list_unique(marked || guessed)::INT AS n_union, coalesce(n_shared / nullif(n_union, 0), 0.5) AS jaccard
FROM sets
"""

_SPAN_BOUNDARIES = ["start", "end"]
_LOSS = """
avg(list_sum([-(0.9::DOUBLE * (i = #_target)::INT + 0.1::DOUBLE / len(#_probs))
  * ln(least(greatest(#_probs[i + 1] / #_total, 1e-7), 1 - 1e-7)) FOR i IN range(len(#_probs))])) AS #_loss
"""
SMOOTHED_LOSS = f"""
WITH targets AS (
  SELECT *, len(string_split(clean_text[1:span_start + 1], ' ')) AS start_target,
    len(string_split(clean_text[1:span_end], ' ')) AS end_target, {each("list_sum(#_probs) AS #_total", _SPAN_BOUNDARIES)}
  FROM ({LOCATED_SPANS}) JOIN span_texts USING (text_id) JOIN (SELECT DISTINCT * FROM span_scores) USING (text_id)
  WHERE span_start IS NOT NULL)
SELECT sentiment, count(*) AS n_texts, {each(_LOSS, _SPAN_BOUNDARIES)}
FROM targets
WHERE {each("len([p FOR p IN #_probs IF p BETWEEN 0 AND 1]) = len(#_probs) AND #_total > 0", _SPAN_BOUNDARIES, " AND ")}
GROUP BY sentiment
"""

"""Reference DuckDB SQL for the corpus queries whose results are exactly specified."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_MEASURES_SQL = rf"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words FROM documents),
windows AS (
  SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS opening,
    unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
  FROM docs, (VALUES (3), (5), (8), (10)) AS lengths(n)),
covered AS (
  SELECT DISTINCT doc_id, n, unnest(range(opening, opening + n)) AS place
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, length(unnest(words)) AS chars FROM docs),
repeats AS (
  SELECT doc_id, count(*) FILTER (n = 8) AS repeated, sum(chars) FILTER (n = 3) AS in_3,
    sum(chars) FILTER (n = 5) AS in_5, sum(chars) FILTER (n = 8) AS in_8, sum(chars) FILTER (n = 10) AS in_10
  FROM covered JOIN places USING (doc_id, place) GROUP BY doc_id),
lines AS (
  SELECT doc_id, sum(copies - 1) AS again, sum(copies * length(line)) AS chars,
    sum((copies - 1) * length(line)) AS chars_again
  FROM (
    SELECT doc_id, line, count(*) AS copies FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE len({_WORDS_SQL.format(text="line")}) > 0 GROUP BY ALL)
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
  length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, coalesce(again, 0)::BIGINT AS n_dup_lines,
  coalesce(chars, 0)::BIGINT AS line_chars, coalesce(chars_again, 0)::BIGINT AS dup_line_chars,
  coalesce(repeated, 0) AS n_repeat_words, coalesce(in_3, 0)::BIGINT AS dup_3gram_chars,
  coalesce(in_5, 0)::BIGINT AS dup_5gram_chars, coalesce(in_8, 0)::BIGINT AS dup_8gram_chars,
  coalesce(in_10, 0)::BIGINT AS dup_10gram_chars,
  n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
  NOT base_failed AND 100 * dup_3gram_chars <= 60 * word_chars AND 100 * dup_5gram_chars <= 40 * word_chars
    AND 100 * dup_8gram_chars <= 35 * word_chars AND 100 * dup_10gram_chars <= 30 * word_chars
    AND 100 * dup_line_chars <= 20 * line_chars AND 100 * n_symbols <= 10 * word_chars AS kept
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

SIMILARITY_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL)} AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
  FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

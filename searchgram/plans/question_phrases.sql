-- Tokens of both questions of ok corpus lines (two or more tokens).
WITH p AS (
  SELECT line_no, string_split(line, ',"') AS parts FROM question_pairs
),
q AS (
  SELECT line_no, 1 AS slot, regexp_replace(regexp_replace(parts[2], '\r$', ''), '"$', '') AS phrase FROM p WHERE len(parts) = 3
  UNION ALL
  SELECT line_no, 2, regexp_replace(regexp_replace(parts[3], '\r$', ''), '"$', '') FROM p WHERE len(parts) = 3
),
t AS (
  SELECT line_no, slot, phrase, regexp_extract_all(replace(lower(phrase), '\x22', ''), '[a-z+]+') AS tokens FROM q
)
SELECT line_no, CAST(slot AS INTEGER) AS slot, phrase, tokens FROM t WHERE len(tokens) >= 2

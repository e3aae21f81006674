-- N-grams of the questions of ok corpus lines, as if each was replayed once.
WITH p AS (
  SELECT line_no, string_split(line, ',"') AS parts FROM question_pairs
),
q AS (
  SELECT regexp_replace(regexp_replace(parts[2], '\r$', ''), '"$', '') AS phrase FROM p WHERE len(parts) = 3
  UNION ALL
  SELECT regexp_replace(regexp_replace(parts[3], '\r$', ''), '"$', '') FROM p WHERE len(parts) = 3
),
toks AS (
  SELECT regexp_extract_all(replace(lower(phrase), '\x22', ''), '[a-z+]+') AS tokens FROM q
),
grams AS (
  SELECT array_to_string(tokens[i:i + n - 1], ' ') AS ngram
  FROM toks
  CROSS JOIN range(2, 4) r(n)
  CROSS JOIN LATERAL unnest(range(1, len(tokens) - n + 2)) u(i)
  WHERE len(tokens) >= n
)
SELECT ngram, count(*) AS count FROM grams GROUP BY ngram

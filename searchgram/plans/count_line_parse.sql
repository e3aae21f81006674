-- Stored ngram<TAB>count lines parsed and marked valid or malformed.
WITH s AS (
  SELECT file, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st FROM count_lines
),
f AS (
  SELECT file, line, st, strpos(st, chr(9)) > 0 AS has_tab,
         split_part(st, chr(9), 2) AS field
  FROM s
),
c AS (
  SELECT *, CASE WHEN has_tab AND regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INTEGER) END AS cnt
  FROM f
)
SELECT file, line,
       CASE WHEN cnt IS NOT NULL THEN trim(regexp_replace(split_part(st, chr(9), 1), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') END AS ngram,
       CAST(cnt AS BIGINT) AS count,
       cnt IS NOT NULL AS valid,
       CASE WHEN NOT has_tab THEN 'no_tab' WHEN cnt IS NULL THEN 'bad_count' END AS reason
FROM c

-- The model from the valid stored count lines, each line one candidate (threshold 10, k 5).
WITH s AS (
  SELECT file, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st FROM count_lines
),
c AS (
  SELECT file, st, CASE WHEN strpos(st, chr(9)) > 0 AND regexp_full_match(split_part(st, chr(9), 2), '[+-]?[0-9]+')
                        THEN try_cast(split_part(st, chr(9), 2) AS INTEGER) END AS cnt
  FROM s
),
v AS (
  SELECT trim(regexp_replace(split_part(st, chr(9), 1), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS ngram,
         CAST(cnt AS BIGINT) AS count
  FROM c WHERE cnt IS NOT NULL
),
cands AS (
  SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin, regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
  FROM v WHERE count >= 10 AND strpos(ngram, ' ') > 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank FROM cands
)
SELECT origin, CAST(rank AS INTEGER) AS rank, predict, count FROM r WHERE rank <= 5

-- The valid stored count lines with their parsed n-gram and count.
WITH s AS (
  SELECT file, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st FROM count_lines
),
c AS (
  SELECT file, st, CASE WHEN strpos(st, chr(9)) > 0 AND regexp_full_match(split_part(st, chr(9), 2), '[+-]?[0-9]+')
                        THEN try_cast(split_part(st, chr(9), 2) AS INTEGER) END AS cnt
  FROM s
)
SELECT file, trim(regexp_replace(split_part(st, chr(9), 1), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS ngram,
       CAST(cnt AS BIGINT) AS count
FROM c WHERE cnt IS NOT NULL

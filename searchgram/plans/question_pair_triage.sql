-- Corpus lines split at every ," into pieces: ok (3), short (<3), irregular (>3).
WITH p AS (
  SELECT line_no, string_split(line, ',"') AS parts FROM question_pairs
)
SELECT line_no,
       CASE WHEN len(parts) = 3 THEN 'ok' WHEN len(parts) < 3 THEN 'short' ELSE 'irregular' END AS status,
       CASE WHEN len(parts) = 3 THEN parts[1] END AS id,
       CASE WHEN len(parts) = 3 THEN regexp_replace(regexp_replace(parts[2], '\r$', ''), '"$', '') END AS question1,
       CASE WHEN len(parts) = 3 THEN regexp_replace(regexp_replace(parts[3], '\r$', ''), '"$', '') END AS question2
FROM p

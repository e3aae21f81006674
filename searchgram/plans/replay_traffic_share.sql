-- Batch (replayed) and live searches per ingest day.
WITH t AS (
  SELECT CAST(ingest_ts AS DATE) AS day, try(decode(body)) AS line FROM log_events
),
f AS (
  SELECT day,
         coalesce(strpos(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '?input=') > 0, false) AS batch,
         coalesce(regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]'), false) AS live
  FROM t
)
SELECT day, count(*) AS events, count(*) FILTER (WHERE batch) AS batch_searches,
       count(*) FILTER (WHERE live) AS live_searches,
       CASE WHEN count(*) FILTER (WHERE batch OR live) > 0
            THEN (count(*) FILTER (WHERE batch)) / (count(*) FILTER (WHERE batch) + count(*) FILTER (WHERE live)) END
            AS replay_share
FROM f GROUP BY day

-- Batch search phrases: the raw text after the first ?input= of each line.
WITH lines AS (
  SELECT ingest_ts, agent, regexp_replace(try(decode(body)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM log_events
)
SELECT ingest_ts, agent, regexp_extract(line, '\?input=([^"=]*)', 1) AS phrase
FROM lines
WHERE strpos(line, '?input=') > 0

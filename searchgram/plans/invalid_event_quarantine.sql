-- Events that are empty, not UTF-8, or without a readable log time.
WITH r AS (
  SELECT ingest_ts, agent, body,
         CASE WHEN octet_length(body) = 0 THEN 'empty'
              WHEN try(decode(body)) IS NULL THEN 'not_utf8'
              WHEN try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') IS NULL THEN 'no_time' END AS reason
  FROM log_events
)
SELECT ingest_ts, agent, reason, body FROM r WHERE reason IS NOT NULL

-- One row per distinct event, with its log time.
SELECT ingest_ts, agent, body, try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS log_ts
FROM (SELECT DISTINCT ingest_ts, agent, body FROM log_events)

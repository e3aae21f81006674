-- Each event with its decoded line and log time.
SELECT ingest_ts, agent, try(decode(body)) AS line, try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
FROM log_events

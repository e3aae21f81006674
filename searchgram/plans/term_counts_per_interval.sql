-- Live terms counted per hour of log time.
WITH lines AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
live AS (
  SELECT ingest_ts, agent, line,
         lower(regexp_extract(line, '\?Input=([^ \t\n\x0B\f\r=]*)', 1)) AS term,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines
  WHERE regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')
)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS interval_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS interval_end,
       term, count(*) AS count
FROM live WHERE ts IS NOT NULL
GROUP BY ALL

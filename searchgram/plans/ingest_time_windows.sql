-- Live terms over 6-hour windows of arrival time, ending every 2 hours.
WITH lines AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
live AS (
  SELECT ingest_ts, agent, line,
         lower(regexp_extract(line, '\?Input=([^ \t\n\x0B\f\r=]*)', 1)) AS term,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS log_ts
  FROM lines
  WHERE regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')
),
ends AS (
  SELECT term, to_timestamp((floor(epoch(ingest_ts) / 7200) + i) * 7200) AS window_end
  FROM live CROSS JOIN range(1, 4) r(i)
)
SELECT window_end - INTERVAL 6 HOUR AS window_start, window_end, term, count(*) AS count
FROM ends GROUP BY ALL

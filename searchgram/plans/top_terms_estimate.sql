-- The 10 heaviest live terms of each UTC day of log time, counts as estimates.
WITH lines AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
live AS (
  SELECT ingest_ts, agent, line,
         lower(regexp_extract(line, '\?Input=([^ \t\n\x0B\f\r=]*)', 1)) AS term,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines
  WHERE regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')
),
counts AS (
  SELECT CAST(ts AS DATE) AS day, term, count(*) AS count
  FROM live WHERE ts IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, term ASC) AS rank FROM counts
)
SELECT day, term, CAST(count AS DOUBLE) AS count_est FROM ranked WHERE rank <= 10

-- Every term of each 6-hour window ranked by count, then term.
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
ends AS (
  SELECT term, to_timestamp((floor(epoch(ts) / 7200) + i) * 7200) AS window_end
  FROM live CROSS JOIN range(1, 4) r(i)
  WHERE ts IS NOT NULL
),
wcounts AS (
  SELECT window_end - INTERVAL 6 HOUR AS window_start, window_end, term, count(*) AS count
  FROM ends GROUP BY ALL
)
SELECT window_start, window_end, term, count,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, term ASC) AS INTEGER) AS rank
FROM wcounts

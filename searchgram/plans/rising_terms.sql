-- The 5 terms per window whose count rose most against the previous window.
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
), r AS (
  SELECT c.window_end, c.term, c.count AS current, coalesce(p.count, 0) AS previous,
         c.count - coalesce(p.count, 0) AS rise
  FROM wcounts c LEFT JOIN wcounts p
    ON p.term = c.term AND p.window_end = c.window_end - INTERVAL 2 HOUR
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY rise DESC, term ASC) AS rank FROM r
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, term, current, previous, rise FROM k WHERE rank <= 5

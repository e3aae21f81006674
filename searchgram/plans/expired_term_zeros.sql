-- Each term in every window from its first one to the last window, 0 where absent.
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
), firsts AS (SELECT term, min(window_end) AS first_end FROM wcounts GROUP BY term),
last AS (SELECT max(window_end) AS until FROM wcounts),
grid AS (
  SELECT term, unnest(generate_series(first_end, until, INTERVAL 2 HOUR)) AS window_end
  FROM firsts, last
)
SELECT g.window_end - INTERVAL 6 HOUR AS window_start, g.window_end, g.term, coalesce(w.count, 0) AS count
FROM grid g LEFT JOIN wcounts w ON w.term = g.term AND w.window_end = g.window_end

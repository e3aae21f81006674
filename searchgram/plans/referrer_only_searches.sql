-- Live terms split by whether the match lies inside the first quoted field.
WITH lines AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
live AS (
  SELECT ingest_ts, agent, line,
         lower(regexp_extract(line, '\?Input=([^ \t\n\x0B\f\r=]*)', 1)) AS term,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines
  WHERE regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')
), s AS (
  SELECT term, strpos(line, '"') AS q1, strpos(line, '?Input=') AS p,
         strpos(substr(line, strpos(line, '"') + 1), '"') AS q2rel
  FROM live
)
SELECT term,
       CASE WHEN q1 > 0 AND p > q1 AND (q2rel = 0 OR p < q1 + q2rel) THEN 'request' ELSE 'referrer' END AS source,
       count(*) AS count
FROM s GROUP BY ALL

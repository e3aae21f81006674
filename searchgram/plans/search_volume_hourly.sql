-- Live and batch searches and distinct clients per log-time hour.
WITH t AS (
  SELECT ingest_ts, try(decode(body)) AS line FROM log_events
),
f AS (
  SELECT ingest_ts, line,
         CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) END AS client,
         coalesce(strpos(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '?input=') > 0, false) AS batch,
         coalesce(regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]'), false) AS live
  FROM t
), k AS (
  SELECT date_trunc('hour', try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS hour, 'live' AS kind, client FROM f WHERE live
  UNION ALL
  SELECT date_trunc('hour', try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')), 'batch', client FROM f WHERE batch
)
SELECT hour, kind, count(*) AS searches, count(DISTINCT client) AS clients
FROM k WHERE hour IS NOT NULL GROUP BY ALL

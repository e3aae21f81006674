-- Clients sending over 5% (and at least 3) of an hour's searches.
WITH t AS (
  SELECT ingest_ts, try(decode(body)) AS line FROM log_events
),
f AS (
  SELECT ingest_ts, line,
         CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) END AS client,
         coalesce(strpos(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '?input=') > 0, false) AS batch,
         coalesce(regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]'), false) AS live
  FROM t
), s AS (SELECT client, date_trunc('hour', ingest_ts) AS hour FROM f WHERE live OR batch),
h AS (SELECT hour, count(*) AS hour_searches FROM s GROUP BY hour),
c AS (SELECT client, hour, count(*) AS searches FROM s WHERE client IS NOT NULL GROUP BY ALL)
SELECT c.client, c.hour, c.searches, h.hour_searches
FROM c JOIN h USING (hour)
WHERE c.searches > 0.05 * h.hour_searches AND c.searches >= 3

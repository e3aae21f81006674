-- Events per arrival minute from the first to the last, zero for idle minutes.
WITH c AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) AS interval_start, count(*) AS events
  FROM log_events GROUP BY 1
),
b AS (SELECT min(interval_start) AS lo, max(interval_start) AS hi FROM c),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS interval_start FROM b)
SELECT g.interval_start, coalesce(c.events, 0) AS events
FROM g LEFT JOIN c ON c.interval_start = g.interval_start

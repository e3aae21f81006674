-- Events and bytes per agent and arrival hour, zeros for silent hours.
WITH c AS (
  SELECT agent, date_trunc('hour', ingest_ts) AS hour, count(*) AS events, sum(octet_length(body)) AS bytes
  FROM log_events GROUP BY ALL
),
b AS (SELECT min(hour) AS lo, max(hour) AS hi FROM c),
g AS (
  SELECT a.agent, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT agent FROM c) a, b
)
SELECT g.agent, g.hour, coalesce(c.events, 0) AS events, CAST(coalesce(c.bytes, 0) AS BIGINT) AS bytes
FROM g LEFT JOIN c ON c.agent IS NOT DISTINCT FROM g.agent AND c.hour = g.hour

-- Repeated deliveries per agent and ingest day.
WITH copies AS (
  SELECT agent, ingest_ts, body, count(*) AS copies FROM log_events GROUP BY ALL
)
SELECT agent, CAST(ingest_ts AS DATE) AS day, sum(copies)::BIGINT AS rows, count(*) AS events,
       (sum(copies) - count(*))::BIGINT AS repeats, max(copies) AS max_copies
FROM copies GROUP BY ALL

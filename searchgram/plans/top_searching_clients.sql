-- The 20 clients sending the most searches.
WITH t AS (
  SELECT ingest_ts, try(decode(body)) AS line FROM log_events
),
f AS (
  SELECT ingest_ts, line,
         CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) END AS client,
         coalesce(strpos(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '?input=') > 0, false) AS batch,
         coalesce(regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]'), false) AS live
  FROM t
), per AS (
  SELECT client, count(*) FILTER (WHERE live OR batch) AS searches, count(*) AS events,
         min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
  FROM f WHERE client IS NOT NULL GROUP BY client
),
total AS (SELECT count(*) FILTER (WHERE live OR batch) AS n FROM f),
r AS (SELECT *, row_number() OVER (ORDER BY searches DESC, client ASC) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, client, searches, events, searches / total.n AS share, first_ts, last_ts
FROM r, total WHERE rank <= 20

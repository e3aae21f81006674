-- Model size at count thresholds 2, 5, 10, 20 and 50 (k 5).
WITH lines AS (
  SELECT ingest_ts, agent, regexp_replace(try(decode(body)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM log_events
),
phrases AS (
  SELECT ingest_ts, agent, regexp_extract(line, '\?input=([^"=]*)', 1) AS phrase
  FROM lines
  WHERE strpos(line, '?input=') > 0
),
toks AS (
  SELECT ingest_ts, agent, phrase,
         regexp_extract_all(replace(lower(phrase), '\x22', ''), '[a-z+]+') AS tokens
  FROM phrases
),
grams AS (
  SELECT ingest_ts, agent, array_to_string(tokens[i:i + n - 1], ' ') AS ngram, n, i AS pos
  FROM toks
  CROSS JOIN range(2, 4) r(n)
  CROSS JOIN LATERAL unnest(range(1, len(tokens) - n + 2)) u(i)
  WHERE len(tokens) >= n
),
counts AS (
  SELECT ngram, count(*) AS count FROM grams GROUP BY ngram
), split AS (
  SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin, count FROM counts
),
per AS (
  SELECT th.t AS threshold, origin, count(*) AS c
  FROM split CROSS JOIN (VALUES (2), (5), (10), (20), (50)) th(t)
  WHERE count >= th.t GROUP BY ALL
)
SELECT CAST(th.t AS INTEGER) AS threshold,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS candidates,
       count(origin) AS origins,
       CAST(coalesce(sum(least(c, 5)), 0) AS BIGINT) AS model_rows,
       count(*) FILTER (WHERE c >= 5) AS full_origins
FROM (VALUES (2), (5), (10), (20), (50)) th(t) LEFT JOIN per ON per.threshold = th.t
GROUP BY th.t

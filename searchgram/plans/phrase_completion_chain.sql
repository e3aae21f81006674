-- One-word origins grown by the rank-1 next word of their last two words, else last word (4 steps).
WITH RECURSIVE lines AS (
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
counts AS (SELECT ngram, count(*) AS count FROM grams GROUP BY ngram),
model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank
    FROM (SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
                 regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
          FROM counts WHERE count >= 10))
  WHERE rank <= 5
),
best AS (SELECT origin, predict FROM model WHERE rank = 1),
chain AS (
  SELECT origin AS start, origin AS phrase, origin AS last1, CAST(NULL AS VARCHAR) AS last2, 0 AS added
  FROM (SELECT DISTINCT origin FROM model WHERE strpos(origin, ' ') = 0)
  UNION ALL
  SELECT start, phrase || ' ' || nxt, nxt, last1 || ' ' || nxt, added + 1
  FROM (
    SELECT c.*, coalesce(b2.predict, b1.predict) AS nxt
    FROM chain c
    LEFT JOIN best b2 ON b2.origin = c.last2
    LEFT JOIN best b1 ON b1.origin = c.last1
  )
  WHERE nxt IS NOT NULL AND added < 4
)
SELECT start, phrase, CAST(added AS INTEGER) AS added
FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY added DESC) AS r FROM chain)
WHERE r = 1

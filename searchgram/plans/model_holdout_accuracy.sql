-- The model of the rows before 2026-03-22 scored on the n-grams of the later rows.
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
train AS (
  SELECT ngram, count(*) AS count FROM grams
  WHERE ingest_ts < TIMESTAMPTZ '2026-03-22 00:00:00+00' GROUP BY ngram
),
model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank
    FROM (SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
                 regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
          FROM train WHERE count >= 10))
  WHERE rank <= 5
),
cases AS (
  SELECT n, regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin, regexp_extract(ngram, '([^ ]*)$', 1) AS actual
  FROM grams WHERE ingest_ts >= TIMESTAMPTZ '2026-03-22 00:00:00+00'
),
scored AS (
  SELECT c.n,
         EXISTS (SELECT 1 FROM model m WHERE m.origin = c.origin) AS covered,
         EXISTS (SELECT 1 FROM model m WHERE m.origin = c.origin AND m.predict = c.actual) AS hit,
         EXISTS (SELECT 1 FROM model m WHERE m.origin = c.origin AND m.predict = c.actual AND m.rank = 1) AS top
  FROM cases c
),
agg AS (
  SELECT n, count(*) AS cases, count(*) FILTER (WHERE covered) AS covered,
         count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE top) AS top1
  FROM scored GROUP BY n
)
SELECT CAST(o.n AS INTEGER) AS n, coalesce(cases, 0) AS cases, coalesce(covered, 0) AS covered,
       coalesce(hits, 0) AS hits, coalesce(top1, 0) AS top1,
       CASE WHEN coalesce(cases, 0) > 0 THEN hits / cases END AS hit_rate
FROM range(2, 4) o(n) LEFT JOIN agg ON agg.n = o.n

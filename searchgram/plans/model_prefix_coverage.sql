-- Share of batch searches whose first one or two words are a model origin.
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
counts AS (SELECT ngram, count(*) AS count FROM grams GROUP BY ngram),
model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank
    FROM (SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
                 regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
          FROM counts WHERE count >= 10))
  WHERE rank <= 5
),
lists AS (SELECT tokens FROM toks WHERE len(tokens) >= 2),
pref AS (
  SELECT 1 AS n, tokens[1] AS prefix FROM lists
  UNION ALL
  SELECT 2, tokens[1] || ' ' || tokens[2] FROM lists
),
agg AS (
  SELECT n, count(*) AS phrases,
         count(*) FILTER (WHERE prefix IN (SELECT origin FROM model)) AS covered
  FROM pref GROUP BY n
)
SELECT CAST(o.n AS INTEGER) AS n, coalesce(phrases, 0) AS phrases, coalesce(covered, 0) AS covered,
       CASE WHEN coalesce(phrases, 0) > 0 THEN covered / phrases END AS share
FROM range(1, 3) o(n) LEFT JOIN agg ON agg.n = o.n

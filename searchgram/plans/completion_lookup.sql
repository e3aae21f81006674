-- Model rows whose origin starts with 'how', numbered best first.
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
),
cands AS (
  SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
         regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
  FROM counts WHERE count >= 10
),
model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY count DESC, predict ASC) AS rank
    FROM cands) WHERE rank <= 5
)
SELECT origin, predict, count,
       CAST(row_number() OVER (ORDER BY count DESC, origin ASC, predict ASC) AS INTEGER) AS pos
FROM model WHERE starts_with(origin, 'how')

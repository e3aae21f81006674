-- Probability of each frequent next word among all continuations of its origin.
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
  SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
         regexp_extract(ngram, '([^ ]*)$', 1) AS predict, count
  FROM counts
),
totals AS (SELECT origin, sum(count) AS total FROM split GROUP BY origin)
SELECT s.origin, s.predict, s.count, CAST(t.total AS BIGINT) AS total, s.count / t.total AS probability
FROM split s JOIN totals t USING (origin)
WHERE s.count >= 10

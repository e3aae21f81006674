-- Distinct n-grams, occurrences, frequent ones and the largest count per order.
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
), per AS (
  SELECT len(string_split(ngram, ' ')) AS n, count(*) AS d, sum(count) AS occ,
         count(*) FILTER (WHERE count >= 10) AS freq, max(count) AS mx
  FROM counts GROUP BY 1
)
SELECT CAST(o.n AS INTEGER) AS n, coalesce(d, 0) AS distinct_ngrams,
       CAST(coalesce(occ, 0) AS BIGINT) AS occurrences, coalesce(freq, 0) AS frequent, mx AS max_count
FROM range(2, 4) o(n) LEFT JOIN per ON per.n = o.n

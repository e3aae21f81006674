-- The autocomplete model: the 5 best next words per origin (threshold 10).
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
ranked AS (
  SELECT regexp_extract(ngram, '^(.*) [^ ]*$', 1) AS origin,
         regexp_extract(ngram, '([^ ]*)$', 1) AS predict,
         count,
         row_number() OVER (PARTITION BY regexp_extract(ngram, '^(.*) [^ ]*$', 1)
                            ORDER BY count DESC, regexp_extract(ngram, '([^ ]*)$', 1) ASC) AS rank
  FROM counts
  WHERE count >= 10
)
SELECT origin, CAST(rank AS INTEGER) AS rank, predict, count
FROM ranked
WHERE rank <= 5

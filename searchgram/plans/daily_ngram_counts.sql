-- N-gram counts per UTC day of log time (rows without a log time left out).
WITH lines AS (
  SELECT ingest_ts, agent, CAST(try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS DATE) AS day, regexp_replace(try(decode(body)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM log_events
),
phrases AS (
  SELECT day, ingest_ts, agent, regexp_extract(line, '\?input=([^"=]*)', 1) AS phrase
  FROM lines
  WHERE strpos(line, '?input=') > 0
),
toks AS (
  SELECT day, ingest_ts, agent, phrase,
         regexp_extract_all(replace(lower(phrase), '\x22', ''), '[a-z+]+') AS tokens
  FROM phrases
),
grams AS (
  SELECT day, array_to_string(tokens[i:i + n - 1], ' ') AS ngram, n, i AS pos
  FROM toks
  CROSS JOIN range(2, 4) r(n)
  CROSS JOIN LATERAL unnest(range(1, len(tokens) - n + 2)) u(i)
  WHERE len(tokens) >= n
),
counts AS (
  SELECT ngram, count(*) AS count FROM grams GROUP BY ngram
)
SELECT day, ngram, count(*) AS count FROM grams WHERE day IS NOT NULL GROUP BY ALL

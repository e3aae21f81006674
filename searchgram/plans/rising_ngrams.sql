-- The 10 n-grams per log-time day whose count rose most against the previous day.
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
daily AS (
  SELECT day, ngram, count(*) AS count FROM grams WHERE day IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT c.day, c.ngram, c.count AS current, coalesce(p.count, 0) AS previous,
         c.count - coalesce(p.count, 0) AS rise
  FROM daily c LEFT JOIN daily p ON p.ngram = c.ngram AND p.day = c.day - 1
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, ngram ASC) AS rank FROM r
)
SELECT day, CAST(rank AS INTEGER) AS rank, ngram, current, previous, rise FROM k WHERE rank <= 10

-- Live search terms: the lower-cased value after the first ?Input=.
WITH lines AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
live AS (
  SELECT ingest_ts, agent, line,
         lower(regexp_extract(line, '\?Input=([^ \t\n\x0B\f\r=]*)', 1)) AS term,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines
  WHERE regexp_matches(line, '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')
)
SELECT ingest_ts, agent, term FROM live

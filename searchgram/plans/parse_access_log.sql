-- Each event split into the web server's combined-log fields plus forwarded-for.
WITH l AS (
  SELECT ingest_ts, agent, try(decode(body)) AS line FROM log_events
),
m AS (
  SELECT ingest_ts, agent, line,
         coalesce(regexp_matches(line, '^([^ ]+) - ([^ ]+) \[([^\]]*)\] "([^"]*)" ([0-9]{3}) ([0-9]+)(?: "([^"]*)" "([^"]*)" "([^"]*)")?$'), false) AS ok
  FROM l
),
f AS (
  SELECT ingest_ts, agent, ok, line,
         regexp_extract(line, '^([^ ]+) - ([^ ]+) \[([^\]]*)\] "([^"]*)" ([0-9]{3}) ([0-9]+)(?: "([^"]*)" "([^"]*)" "([^"]*)")?$',
                        ['client', 'user', 'time', 'request', 'status', 'bytes', 'referrer', 'user_agent', 'forwarded']) AS g
  FROM m
),
r AS (
  SELECT ingest_ts, agent, ok,
         CASE WHEN ok THEN g.client END AS client,
         CASE WHEN ok THEN g.time END AS time,
         CASE WHEN ok THEN g.request END AS request,
         CASE WHEN ok THEN g.status END AS status,
         CASE WHEN ok THEN g.bytes END AS bytes,
         CASE WHEN ok AND ends_with(line, '"') THEN g.referrer END AS referrer,
         CASE WHEN ok AND ends_with(line, '"') THEN g.user_agent END AS user_agent,
         CASE WHEN ok AND ends_with(line, '"') THEN g.forwarded END AS forwarded
  FROM f
),
p AS (
  SELECT *, split_part(request, ' ', 1) AS method,
         strpos(request, ' ') > 0 AS has_rest,
         regexp_extract(request, '([^ ]*)$', 1) AS last_word
  FROM r
),
q AS (
  SELECT *, CASE WHEN has_rest AND starts_with(last_word, 'HTTP/') THEN last_word END AS protocol,
         CASE WHEN has_rest THEN substr(request, length(split_part(request, ' ', 1)) + 2)
              WHEN request IS NOT NULL THEN '' END AS rest
  FROM p
)
SELECT ingest_ts, agent, ok, client,
       try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS log_ts,
       method,
       CASE WHEN protocol IS NOT NULL THEN substr(rest, 1, greatest(length(rest) - length(protocol) - 1, 0)) ELSE rest END AS target,
       protocol,
       CAST(status AS INTEGER) AS status,
       try_cast(bytes AS BIGINT) AS bytes,
       referrer, user_agent, forwarded
FROM q

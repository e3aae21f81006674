-- Requests per log-time day and HTTP status.
WITH t AS (
  SELECT try(decode(body)) AS line FROM log_events
)
SELECT CAST(try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS DATE) AS day,
       CAST(nullif(regexp_extract(line, '" ([0-9]{3}) ', 1), '') AS INTEGER) AS status,
       count(*) AS requests
FROM t GROUP BY ALL

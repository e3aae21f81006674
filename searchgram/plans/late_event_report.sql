-- Log-time lag behind arrival per agent and ingest day.
WITH t AS (
  SELECT agent, CAST(ingest_ts AS DATE) AS day,
         epoch_us(ingest_ts) - epoch_us(try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1),
                                                     '%d/%b/%Y:%H:%M:%S %z')) AS delay_us
  FROM log_events
)
SELECT agent, day, count(*) AS events,
       count(*) FILTER (WHERE delay_us IS NULL) AS no_time,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay_us < 0) AS ahead,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM t GROUP BY ALL

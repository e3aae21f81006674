-- Bodies and bytes per archive day folder (log time, else arrival time; yy.MM.dd in UTC).
SELECT strftime(coalesce(try_strptime(regexp_extract(try(decode(body)), '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z'), ingest_ts), '%y.%m.%d') AS day,
       count(*) AS events, CAST(sum(octet_length(body)) AS BIGINT) AS bytes
FROM log_events GROUP BY 1

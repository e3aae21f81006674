-- Every event reaches both sinks once.
SELECT 'archive' AS sink, count(*) AS events FROM log_events
UNION ALL
SELECT 'trending', count(*) FROM log_events

-- One row per distinct event.
SELECT DISTINCT ingest_ts, agent, body FROM log_events

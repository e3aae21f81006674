"""Structured Streaming jobs over collected log events.

All jobs read events with the fixed schema ``ingest_ts, agent, body``,
checkpoint offsets and state to a caller-given folder, and write sinks that
tolerate a retried micro-batch (partition overwrite keyed by window or
batch id, or Spark's exactly-once file sink).
"""

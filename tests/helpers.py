"""Builders for small hand-made inputs.

Every log line, host and body built here or in the tests is made up for the
tests; some bodies are deliberately corrupted (cut lines, bytes that are not
UTF-8) to exercise the junk handling.
"""

from __future__ import annotations

import datetime as dt

from searchgram.sources.tables import LOG_EVENTS_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def events(spark, bodies, start=T0, agent="edge-01", step_seconds=1):
    """log_events rows for raw bodies (str or bytes), one second apart."""
    rows = []
    for i, body in enumerate(bodies):
        raw = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((start + dt.timedelta(seconds=i * step_seconds), agent, bytearray(raw)))
    return spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)


def batch_line(request: str, client: str = "192.0.2.1") -> str:
    """A replayed-search log line holding ``request`` as its request field."""
    return f'{client} - - [07/Jun/2017:08:05:50 +0800] "{request}" 400 173 "-" "-" "-"'


def live_line(target: str, when: str = "01/Mar/2026:08:00:00 +0800", client: str = "10.0.0.1",
              referrer: str = "-") -> str:
    """A browser log line requesting ``target`` over HTTP/1.1."""
    return f'{client} - - [{when}] "GET {target} HTTP/1.1" 200 512 "{referrer}" "UA" "-"'

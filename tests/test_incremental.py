"""Day-by-day n-gram totals and served-model refresh."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

import datetime as dt
import os
from searchgram.plans import incremental
from searchgram.plans.model import ngram_counts_of
from searchgram.sources.tables import LOG_EVENTS_SCHEMA
from tests.helpers import batch_line

DAYS = {
    dt.date(2026, 3, 1): ["red bolt"] * 6 + ["blue nut"],
    dt.date(2026, 3, 2): ["red bolt"] * 5 + ["red nut"] * 10,
    dt.date(2026, 3, 3): ["blue nut"] * 12,
}


def _events(spark):
    rows = []
    for day, phrases in DAYS.items():
        start = dt.datetime.combine(day, dt.time(12), tzinfo=dt.timezone.utc)
        for i, p in enumerate(phrases):
            rows.append((start + dt.timedelta(seconds=i), "edge-01",
                         bytearray(batch_line(f"GET /r?input={p}").encode())))
    return spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)


def test_totals_equal_a_full_recount_and_reruns_change_nothing(spark, tmp_dir):
    events = _events(spark)
    store = incremental.NgramStore(spark, os.path.join(tmp_dir, "store"))
    pending = store.stage_day_counts(events)
    assert pending == sorted(DAYS)
    for day in pending:
        assert store.merge_day(day)
    assert not store.merge_day(pending[0])
    assert store.stage_day_counts(events) == []
    totals = {r["ngram"]: (r["count"], r["first_day"], r["last_day"]) for r in store.totals().collect()}
    full = {r["ngram"]: r["count"] for r in ngram_counts_of(events).collect()}
    assert {k: v[0] for k, v in totals.items()} == full
    assert totals["red bolt"] == (11, dt.date(2026, 3, 1), dt.date(2026, 3, 2))
    assert totals["blue nut"] == (13, dt.date(2026, 3, 1), dt.date(2026, 3, 3))


def test_backfill_steps_give_the_same_totals(spark, tmp_dir):
    events = _events(spark)
    one = incremental.NgramStore(spark, os.path.join(tmp_dir, "one"))
    for day in one.stage_day_counts(events):
        one.merge_day(day)
    many = incremental.NgramStore(spark, os.path.join(tmp_dir, "many"))
    pending = many.stage_day_counts(events)
    assert many.merge_days(pending[:2]) and many.merge_days(pending)
    assert not many.merge_days(pending)
    assert many.merged_days() == sorted(DAYS)
    assert sorted(map(tuple, many.totals().collect())) == sorted(map(tuple, one.totals().collect()))


def test_days_may_come_in_any_order(spark, tmp_dir):
    events = _events(spark)
    store = incremental.NgramStore(spark, os.path.join(tmp_dir, "store"))
    first, second, third = store.stage_day_counts(events)
    for day in (first, third, second):
        assert store.merge_day(day)
    totals = {r["ngram"]: (r["count"], r["first_day"], r["last_day"]) for r in store.totals().collect()}
    assert {k: v[0] for k, v in totals.items()} == {r["ngram"]: r["count"] for r in ngram_counts_of(events).collect()}
    assert totals["red bolt"] == (11, first, second)
    assert totals["blue nut"] == (13, first, third)

"""Sessions, related searches, and who searches, against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from searchgram.operators import corpus, extract, traffic
from searchgram.plans import corpus as corpus_plans, traffic as traffic_plans
from searchgram.sources import tables
from tests.helpers import batch_line, events, live_line

SECOND = dt.timedelta(seconds=1)
GAP = 1800 * SECOND


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sessions(searches):
    by_client = defaultdict(list)
    for client, ts, term in searches:
        by_client[client].append((ts, term))
    out = []
    for client, own in by_client.items():
        last = None
        for ts, term in sorted(own):
            if last is None or ts - last >= GAP:
                out.append([client, ts, ts, 0, set()])
            last = out[-1][2] = ts
            out[-1][3] += 1
            out[-1][4].add(term)
    return sorted(((c, a, b, n, len(t)) for c, a, b, n, t in out), key=repr)


def related(searches, k=5):
    clients = defaultdict(set)
    by_client = defaultdict(list)
    for client, ts, term in searches:
        by_client[client].append((ts, term))
    for client, own in by_client.items():
        own.sort()
        for i, (at, a) in enumerate(own):
            for later, b in own[i + 1 :]:
                if later - at >= GAP:
                    break
                if later > at and a != b:
                    clients[a, b].add(client)
    best = defaultdict(list)
    for (a, b), who in clients.items():
        best[a].append((-len(who), b))
    return sorted(((a, rank, b, -n) for a, own in best.items() for rank, (n, b) in enumerate(sorted(own)[:k], 1)), key=repr)


@pytest.fixture(scope="module")
def searches():
    """Made-up searches: a busy client with a third of all, times on and around the half hour, repeats and ties."""
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 1, 7)
    out = [(draw.choice(["busy", *(f"c{i}" for i in range(8)), "busy", "busy"]), start + SECOND * 300 * draw.randrange(80) + SECOND * draw.choice([-1, 0, 0, 1]),
            f"t{int(draw.random() ** 2 * 12)}") for _ in range(700)]
    return out + out[:50] + [("edge", start, "a"), ("edge", start + GAP, "b"), ("edge", start + 2 * GAP - SECOND, "c")]


def test_questions_and_their_searches(spark, data_dir):
    text = 'Is a café safe?\n"x"\x7f = 5'
    df = spark.createDataFrame([(text,), ("plain", ), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(corpus.logged_text(df["text"])).collect()] == [
        r'Is a caf\xC3\xA9 safe?\x0A\x22x\x22\x7F = 5', "plain", None, ""]
    pairs = spark.createDataFrame([(1, '7,"Is a café safe?","Red bolt = size"'), (2, '8,"one","Is a CAFé, safe"'), (3, "bad")], tables.QUESTION_PAIRS_SCHEMA)
    log = events(spark, [batch_line(r"GET /r?input=Is a caf\xC3\xA9 safe?\x22"), batch_line("GET /r?input=lost words"), batch_line("GET /r?input=one")])
    assert rows_of(corpus.reconcile_replay(pairs, log)) == [("is a caf xc xa safe", 2, 1), ("lost words", 0, 1), ("red bolt", 1, 0)]
    whole = corpus_plans.replay_reconcile(spark, f"{data_dir}/sf0.01")
    received = extract.normalize_search_tokens(tables.log_events(spark, f"{data_dir}/sf0.01")).count()
    assert whole.groupBy().sum("received").first()[0] == received and whole.count() == whole.select("text").distinct().count()


def test_crawlers_replay_and_people(spark, data_dir):
    crawler = live_line("/r?input=red").replace('"UA"', '"Any-BOT/1"')
    log = events(spark, [crawler, crawler, live_line("/r?Input=red"), batch_line("GET /r?input=a b"), live_line("/home"), "?input=x"])
    day = dt.date(2026, 3, 1)
    assert rows_of(traffic.crawler_search_share(log)) == [
        (day, "crawler", 2, 2, 0.4), (day, "human", 0, 1, 0.2), (day, "replay", 2, 2, 0.4)]
    base = f"{data_dir}/sf0.01"
    parsed = extract.parse_access_log(tables.log_events(spark, base))
    crawlers = parsed.where("lower(user_agent) rlike 'bot|crawler|spider' and (instr(target, '?input=') > 0 or instr(referrer, '?input=') > 0)").count()
    total = Counter()
    for r in traffic_plans.crawler_search_share(spark, base).collect():
        total[r["source"]] += r["batch_searches"]
        total[r["day"]] += r["share"]
    assert total["human"] == 0 and total["crawler"] == crawlers > 0
    assert all(abs(v - 1) < 1e-9 for k, v in total.items() if isinstance(k, dt.date))
    assert total["crawler"] + total["replay"] == extract.extract_search_phrases(tables.log_events(spark, base)).count()

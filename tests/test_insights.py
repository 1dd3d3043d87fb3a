"""Anomalies, commits, column profiles and topics against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import json
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from feedmart import jobs
from feedmart.plans import insights
from feedmart.sources.warehouse import Warehouse, read_input
from tests import brute


@pytest.fixture(params=["odd_root", "small_root"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def values(df):
    return Counter(tuple(r) for r in df.collect())


def test_activity_anomalies(spark, root):
    counts = Counter((e["event_type"], e["created_at"].replace(minute=0, second=0, microsecond=0))
                     for e in brute.rows(root, "github_events_raw") if e["created_at"])
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    want, hour = Counter(), first + dt.timedelta(days=7)
    while hour <= last:
        for kind in {k for k, _ in counts}:
            usual = statistics.median(counts[kind, hour - dt.timedelta(days=d)] for d in range(1, 8))
            n = counts[kind, hour]
            if (n - usual) ** 2 > 9 * max(usual, 1):
                want[kind, hour, n, usual, "high" if n > usual else "low"] += 1
        hour += dt.timedelta(hours=1)
    assert values(jobs.activity_anomalies(spark, root)) == want


def commits(feed):
    carried, pushes = {}, defaultdict(set)
    for r in feed:
        try:
            found = json.loads(r["payload"] or "")["commits"] if r["type"] == "PushEvent" and r["id"] else []
        except (ValueError, KeyError, TypeError):
            continue
        for at, c in enumerate(found if isinstance(found, list) else []):
            if isinstance(c, dict) and isinstance(c.get("sha"), str) and c["sha"]:
                text = lambda x: x if isinstance(x, str) else None
                name, author = (r["repo"] or {}).get("name"), c.get("author")
                row = (name, text(author.get("name")) if isinstance(author, dict) else None, text(c.get("message")), r["id"], brute.parse_iso(r["created_at"]))
                pushes[c["sha"]].add(r["id"])
                carried.setdefault(c["sha"], []).append(((name is None, r["seq"], at), row))
    return Counter((sha, *min(rows, key=lambda x: x[0])[1], len(pushes[sha])) for sha, rows in carried.items())


def test_commit_history(spark, root, scratch):
    want = commits(brute.rows(root, "gh_event_feed"))
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        assert want and values(insights.store_commits(wh, read_input(spark, root, "gh_event_feed"))) == want


def test_commits_of_odd_payloads(spark):
    """Made-up payloads with missing, repeated and wrongly typed parts."""
    payloads = ['{"commits":[{"sha":"a","author":{"name":7},"message":"x\\ny"},{"sha":"a","message":"second"},{"sha":5},{"sha":""},3,null]}',
                '{"commits":{"sha":"b"}}', "[1]", "not json", None, '{"commits":[{"sha":"c","author":"me"}]}', '{"commits":null}']
    rows = [{"seq": i, "id": str(i), "type": "PushEvent", "repo": None if i < 5 else {"id": 1, "name": "r"}, "created_at": None, "payload": p}
            for i, p in enumerate([*payloads, payloads[0]])]
    feed = spark.createDataFrame(rows, "seq bigint, id string, type string, repo struct<id: bigint, name: string>, created_at string, payload string")
    assert values(insights.pushed_commits(feed)) == commits(rows)


def test_profile_warehouse(spark, root):
    found = {(r.table_name, r.column_name): r for r in jobs.profile_warehouse(spark, root).collect()}
    assert len(found) == 41

    def shown(x):
        if isinstance(x, dt.datetime):
            return str(x).rstrip("0") if x.microsecond else str(x)
        return str(x).lower() if isinstance(x, bool) else str(x)

    for name in {t for t, _ in found}:
        rows = brute.rows(root, name)
        for c in rows[0]:
            known, r = [x[c] for x in rows if x[c] is not None], found[name, c]
            texts = [x for x in known if isinstance(x, str)]
            assert (r.row_count, r.nulls, r.blanks) == (len(rows), len(rows) - len(known), sum(not x.strip() for x in texts)), (name, c)
            assert abs(r.distinct_values - len(set(known))) <= 0.05 * len(set(known))
            assert (r.min_value, r.max_value) == ((shown(min(known)), shown(max(known))) if known else (None, None))
            assert r.max_length == max(map(len, texts), default=None)


def test_profile_of_an_empty_table(spark):
    (row,) = insights.profile_table("t", spark.createDataFrame([], "a string")).collect()
    assert tuple(row) == ("t", "a", 0, 0, 0, 0, None, None, None)


def words(text):
    runs = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower()).split()
    return {w for w in runs if any(unicodedata.category(c)[0] == "L" for c in w)}


def test_shared_topics(spark, root):
    told, done = defaultdict(list), defaultdict(list)
    for s in jobs.stg_hn_stories(spark, root).where("time_posted IS NOT NULL").collect():
        for w in words(s.title):
            told[w, s.time_posted.date()].append(s)
    for e in jobs.stg_github_events(spark, root).where("created_at IS NOT NULL").collect():
        for w in words(e.repo_short_name or ""):
            done[w, e.created_at.date()].append(e)
    topics = {w for w, _ in told} & {w for w, _ in done}
    want = Counter(
        (w, day, len(told.get((w, day), [])), len(es := done.get((w, day), [])), len({e.repo_name for e in es}), len({e.actor_login for e in es} - {None}))
        for w, day in {*told, *done} if w in topics
    )
    assert want and values(jobs.shared_topics(spark, root)) == want

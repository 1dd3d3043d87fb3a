"""Jobs that keep tables up to date or compare them, against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.__main__ import main
from feedmart.operators import quality, reconcile
from feedmart.plans import cycle, daily, ingest, marts, stories
from feedmart.schemas import EVENT_LENGTH_LIMITS, STORY_LENGTH_LIMITS, TABLES
from feedmart.sources import repos
from feedmart.sources.warehouse import Warehouse, read_input
from feedmart.streaming import trending
from tests import brute
from tests.conftest import data_dir
from tests.test_streaming import land_by_poll

CLOCK = dt.datetime(2024, 6, 1, 12)
ROOTS = ["odd_root", "small_root"]


@pytest.fixture(params=ROOTS)
def root(request) -> str:
    return request.getfixturevalue(request.param)


def given(spark, folder, root, *names):
    return Warehouse(spark, folder, bases={n: f"{root}/{n}.parquet" for n in names})


def distinct(records):
    """Without copies of landed rows, which have the same seq."""
    return list({r["seq"]: r for r in records}.values())


def values(df, *without):
    return Counter(tuple(r) for r in df.drop(*without).collect())


# ---------------------------------------------------------------- live list


def busiest(root, top=10):
    table, _ = brute.insert_events([], brute.rows(root, "gh_event_feed"))
    hours = defaultdict(lambda: defaultdict(list))
    for e in table.values():
        if e["created_at"] and e["repo_name"] is not None:
            hours[e["created_at"].replace(minute=0, second=0, microsecond=0)][e["repo_name"]].append(e["actor_login"])
    return Counter(
        (hour, rank + 1, name, len(people), len({p for p in people if p is not None}))
        for hour, found in hours.items()
        for rank, (name, people) in enumerate(sorted(found.items(), key=lambda x: (-len(x[1]), x[0]))[:top])
    )


def test_live_list_in_one_micro_batch(spark, root):
    assert values(jobs.live_trending_repos(spark, root)) == busiest(root)


def test_live_list_over_many_micro_batches_and_a_restart(spark, odd_root, scratch):
    wh, landing = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/landing"
    polls = land_by_poll(odd_root, "gh_event_feed", landing, polls=set())
    half = len(polls) // 2
    land_by_poll(odd_root, "gh_event_feed", landing, polls=set(polls[:half]))
    run = lambda files: trending.start_live_trending(wh, landing, f"{scratch}/ckpt", max_files_per_trigger=files).awaitTermination()
    run(3)
    land_by_poll(odd_root, "gh_event_feed", landing, polls={polls[0], *polls[half:]})  # one poll again
    run(5)
    assert values(wh.table("live_trending_repos")) == busiest(odd_root)


# ---------------------------------------------------------------- daily activity


def test_daily_activity_renews_only_touched_days(spark, root, scratch):
    names = ("github_events_raw", "hn_stories_raw")
    wh = given(spark, scratch, root, *names)
    before = {n: {r[0]: r for r in wh.table(n).collect()} for n in names}
    daily.load_and_renew(wh, *[df.limit(0) for df in jobs._valid_feeds(spark, root)], CLOCK)  # builds the mart
    files = {f.split("part=")[1].split("/")[0]: f for f in wh.partitioned(daily.MART, marts.build_marts(
        *[wh.table(n) for n in (*names, "ingestion_log")])["mart_combined_activity"].schema).inputFiles()}

    renewed = daily.load_and_renew(wh, *jobs._valid_feeds(spark, root), CLOCK)
    rebuilt = marts.build_marts(*[wh.table(n) for n in (*names, "ingestion_log")])["mart_combined_activity"]
    assert values(renewed, "refreshed") == values(rebuilt)
    days = set()
    for name, time, counters in ((names[0], "created_at", ()), (names[1], "time_posted", ("score", "comment_count"))):
        for r in wh.table(name).collect():
            old = before[name].get(r[0])
            if r[time] and (old is None or any(old[c] != r[c] for c in counters)):
                days.add(r[time].date())
    assert {r.activity_date.date() for r in renewed.where("refreshed").collect()} == days
    assert days and len(days) < renewed.count()
    now = set(renewed.inputFiles())
    assert {day for day, f in files.items() if f in now} == set(files) - {str(d) for d in days}

    rows = values(renewed, "refreshed")
    again = daily.load_and_renew(wh, *jobs._valid_feeds(spark, root), CLOCK)
    assert again.where("refreshed").isEmpty() and values(again, "refreshed") == rows


def test_days_of_a_run_that_broke_off_are_renewed_later(spark, small_root, scratch, monkeypatch):
    wh = given(spark, scratch, small_root, "github_events_raw", "hn_stories_raw")
    feeds = jobs._valid_feeds(spark, small_root)
    daily.load_and_renew(wh, *[df.limit(0) for df in feeds], CLOCK)
    with monkeypatch.context() as broken:
        broken.setattr(wh, "replace_parts", lambda name, rows: 1 / 0 if name == daily.MART else Warehouse.replace_parts(wh, name, rows))
        with pytest.raises(ZeroDivisionError):
            daily.load_and_renew(wh, *feeds, CLOCK)
    renewed = daily.load_and_renew(wh, *feeds, CLOCK)
    rebuilt = marts.build_marts(*[wh.table(n) for n in ("github_events_raw", "hn_stories_raw", "ingestion_log")])
    assert values(renewed, "refreshed") == values(rebuilt["mart_combined_activity"])


# ---------------------------------------------------------------- story versions and reposts


def versions(records):
    history = {}
    for poll in brute.by_poll(records).values():
        times = {r["id"]: r for r in reversed(poll)}  # the first copy of each id
        for story in brute.validate_stories(poll)[0]:
            raw, known = times[story["hn_id"]], history.setdefault(story["hn_id"], [])
            old = known[-1] if known else (None, None, None, "story", None)
            now = (story["title"], *(old[i] if raw[c] is None else raw[c] for i, c in ((1, "url"), (2, "by"), (3, "type"))))
            if not known or now != old[:4]:
                known.append((*now, raw["fetched_at"]))
    return Counter(
        (i, n + 1, *v, known[n + 1][4] if n + 1 < len(known) else None, n + 1 == len(known))
        for i, known in history.items() for n, v in enumerate(known)
    )


def test_story_versions(spark, root):
    assert values(jobs.story_versions(spark, root)) == versions(brute.rows(root, "hn_story_feed"))


def test_story_versions_carry_what_is_not_reported(spark):
    """Made-up polls of one story: a field that isn't reported stays, one that changes back opens a version."""
    seen = [("A", None, "ann", None), ("A", "u", None, "story"), ("B", None, None, "ask"), ("A ", "u", "ann", "ask"), ("a", "u", "ann", "ask")]
    rows = [{"seq": i, "poll_id": i, "fetched_at": CLOCK + dt.timedelta(hours=i), "id": 1, "title": t, "url": u, "by": b, "type": k}
            for i, (t, u, b, k) in enumerate(seen)]
    rows.append(rows[2])
    feed = spark.createDataFrame([tuple(r.get(f) for f in TABLES["hn_story_feed"].names) for r in rows], TABLES["hn_story_feed"])
    assert values(stories.story_versions(feed)) == versions(rows)
    assert [r.title for r in stories.story_versions(feed).orderBy("version").collect()] == ["A", "A", "B", "A", "a"]


def link(url):
    url = re.sub(r"(?is)^https?://|", "", url, count=1).split("#")[0]
    url = re.sub(r"(?i)^www\.", "", url).rstrip("/")
    host = re.match(r"[^/?]*", url)[0]
    return host.lower() + url[len(host):]


def test_links_in_one_form(spark):
    urls = ["https://www.A.example/x/", "http://a.example/x#top", "a.example/X", "HTTP://WWW.a.example?Q=1//", "https://#a", "ftp://A/b", "//", "x\n#y\nz"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(stories.link_of(F.col("url"))).collect()
    assert [r[0] for r in rows] == [link(u) for u in urls]
    assert rows[0] == rows[1] != rows[2]


def test_story_reposts(spark, root):
    posted = defaultdict(list)
    for s in brute.rows(root, "hn_stories_raw"):
        if s["title"].strip(" ") and s["url"] and link(s["url"]):
            posted[link(s["url"])].append(s)
    late = dt.datetime.max
    expected = Counter()
    for name, found in posted.items():
        if len(found) > 1:
            times = [s["time_posted"] for s in found if s["time_posted"]]
            scores = [s["score"] for s in found if s["score"] is not None]
            first = min(found, key=lambda s: (s["time_posted"] or late, s["hn_id"]))
            best = min(found, key=lambda s: (s["score"] is None, -(s["score"] or 0), s["hn_id"]))
            expected[(name, len(found), len({s["author"] for s in found} - {None}), first["hn_id"], best["hn_id"],
                      min(times, default=None), max(times, default=None), max(scores, default=None))] += 1
    assert values(jobs.story_reposts(spark, root)) == expected


def first_and_later(root):
    history = defaultdict(list)
    records = brute.rows(root, "hn_story_feed")
    for poll, landed in brute.by_poll(records).items():
        times = {r["id"]: r["fetched_at"] for r in reversed(landed)}
        for s in brute.validate_stories(landed)[0]:
            history[s["hn_id"]].append((times[s["hn_id"]], poll, s["score"]))
    held_from = max(r["fetched_at"] for r in records) - dt.timedelta(hours=72)
    out = {}
    for i, seen in history.items():
        start = min(seen)
        later = min((x for x in seen if x[0] >= start[0] + dt.timedelta(hours=12)), default=None)
        out[i] = (start[0], start[2], later and later[2], start[0] >= held_from), later and later[0] < held_from
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.1"])
def test_story_score_forecast(spark, odd_root, scale):
    root = odd_root if scale == "odd" else str(data_dir() / scale)
    want, rows = first_and_later(root), jobs.story_score_forecast(spark, root).collect()
    assert {r.hn_id: tuple(r)[1:5] for r in rows} == {i: w for i, (w, _) in want.items()} and len(rows) == len(want)
    assert all(math.isfinite(r.forecast) for r in rows)
    size = lambda x: math.log1p(max(x, 0))
    known = [size(w[2]) - size(w[1]) for w, learned in want.values() if learned]
    held_out = [r for r in rows if r.held_out and r.outcome is not None]
    if scale == "sf0.1":
        plain = statistics.mean(abs(size(r.start_score) + statistics.median(known) - size(r.outcome)) for r in held_out)
        assert len(known) >= 200 and statistics.mean(abs(size(r.forecast) - size(r.outcome)) for r in held_out) < 0.7 * plain


# ---------------------------------------------------------------- guarded load


def too_long(row, limits):
    return [c for c, n in limits.items() if row[c] is not None and len(row[c]) > n]


def guarded(root):
    out, quarantine = Counter(), 0
    for table, feed, judge, limits in (
        ("github_events_raw", "gh_event_feed", brute.validate_events, EVENT_LENGTH_LIMITS),
        ("hn_stories_raw", "hn_story_feed", brute.validate_stories, STORY_LENGTH_LIMITS),
    ):
        key = TABLES[table].names[0]
        stored = {r[key] for r in brute.rows(root, table)}
        for poll, records in brute.by_poll(brute.rows(root, feed)).items():
            valid, counts, _ = judge(records)
            sound = [r[key] for r in valid if not too_long(r, limits)]
            new = [i for i in sound if i not in stored]
            stored.update(new)
            quarantine += len(valid) - len(sound)
            out[(table, poll, counts["total"], counts["invalid"], counts["duplicates_removed"], len(valid) - len(sound), len(new), len(sound) - len(new))] += 1
    return out, quarantine


def test_guarded_load(spark, root, scratch):
    wh = given(spark, scratch, root, "github_events_raw", "hn_stories_raw")
    feeds = [read_input(spark, root, n) for n in ("gh_event_feed", "hn_story_feed")]
    expected, quarantined = guarded(root)
    loaded = ingest.guarded_load(wh, *feeds, CLOCK).collect()
    assert Counter(tuple(r) for r in loaded) == expected
    assert quarantined > 0 or "odd" not in root
    kept_out = lambda: sum(spark.read.parquet(wh.path(f"{n}_quarantine")).count() for n in ("github_events_raw", "hn_stories_raw"))
    assert kept_out() == quarantined
    again = ingest.guarded_load(wh, *feeds, CLOCK).collect()
    assert sum(r.inserted for r in again) == 0 and kept_out() == quarantined
    still = lambda rows: {(r.table_name, r.poll_id, r.landed, r.invalid, r.duplicates, r.quarantined, r.inserted + r.skipped) for r in rows}
    assert still(again) == still(loaded)
    longest = wh.table("github_events_raw").agg(F.max(F.length("repo_name"))).first()[0]
    assert longest <= EVENT_LENGTH_LIMITS["repo_name"]


# ---------------------------------------------------------------- reconciliation


def test_reconcile_event_store(spark, root):
    expected, _ = brute.insert_events([], brute.rows(root, "gh_event_feed"))
    stored = {r["event_id"]: r for r in brute.rows(root, "github_events_raw")}
    faults = Counter()
    for i, e in expected.items():
        if i not in stored:
            faults[(i, "event_id", "missing")] += 1
            continue
        for c in reconcile.COMPARED:
            a, b = (x.replace(microsecond=0) if isinstance(x, dt.datetime) else x for x in (e[c], stored[i][c]))
            if a != b:
                faults[(i, c, "not_stored" if b is None else "not_landed" if a is None else "different")] += 1
    assert values(jobs.reconcile_event_store(spark, root)) == faults


def test_reconcile_finds_each_kind_of_fault(spark):
    """Made-up events with one fault of each kind."""
    schema = "event_id string, event_type string, actor_id bigint, actor_login string, repo_id bigint, repo_name string, public boolean, created_at timestamp_ntz"
    row = lambda i, **changed: tuple({"event_id": i, "event_type": "T", "actor_id": 1, "actor_login": "a", "repo_id": None, "repo_name": "r",
                                      "public": True, "created_at": CLOCK, **changed}.values())
    landed = spark.createDataFrame([row("1"), row("2"), row("3"), row("4", actor_login=None), row("5")], schema)
    stored = spark.createDataFrame([row("1", created_at=CLOCK.replace(microsecond=9)), row("3", repo_name="R", actor_id=None), row("4"), row("6"), row("5 ")], schema)
    assert values(reconcile.reconcile_events(landed, stored)) == Counter(
        [("2", "event_id", "missing"), ("5", "event_id", "missing"), ("3", "repo_name", "different"), ("3", "actor_id", "not_stored"), ("4", "actor_login", "not_landed")]
    )


# ---------------------------------------------------------------- repository table


def test_repo_catalog(spark, root, scratch):
    records = brute.rows(root, "github_events_raw")
    for poll in brute.by_poll(brute.rows(root, "gh_event_feed")).values():
        records += brute.validate_events(poll)[0]
    named = defaultdict(list)
    for r in records:
        if r["repo_id"] is not None and r["repo_name"] and len(r["repo_name"]) <= 512:
            named[r["repo_id"]].append((r["created_at"] or dt.datetime.min, r["repo_name"]))
    latest = {i: min(n for t, n in found if t == max(found)[0]) for i, found in named.items()}
    wh = Warehouse(spark, scratch)
    frames = read_input(spark, root, "github_events_raw"), jobs._valid_feeds(spark, root)[0]
    repos.fill_repo_catalog(wh, repos.named_repos(*frames), CLOCK)
    rows = wh.table("github_repos_raw").collect()
    assert Counter((r.repo_id, r.repo_name) for r in rows) == Counter(latest.items())
    assert all(r.owner == (r.repo_name.split("/")[0] if "/" in r.repo_name else None) for r in rows)
    assert {(r.stars, r.forks, r.open_issues, r.language, r.created_at, r.ingested_at) for r in rows} == {(0, 0, 0, None, None, CLOCK)}
    repos.fill_repo_catalog(wh, repos.named_repos(*frames), CLOCK + dt.timedelta(days=1))
    assert Counter(wh.table("github_repos_raw").collect()) == Counter(rows)


def test_a_renamed_repository_keeps_its_details(spark, scratch):
    wh = Warehouse(spark, scratch)
    row = {"repo_id": 7, "repo_name": "a/b", "owner": "a", "language": "C", "stars": 9}
    wh.seed("github_repos_raw", spark.createDataFrame([tuple(row.get(f) for f in TABLES["github_repos_raw"].names)], TABLES["github_repos_raw"]))
    events = spark.createDataFrame([(7, "x/b", CLOCK), (7, "a/b", None), (8, "", CLOCK), (None, "q/r", CLOCK), (9, "s" * 300 + "/t", None)],
                                   "repo_id bigint, repo_name string, created_at timestamp_ntz")
    repos.fill_repo_catalog(wh, repos.named_repos(events), CLOCK)
    found = {r.repo_id: (r.repo_name, r.owner, r.language, r.stars, r.forks) for r in wh.table("github_repos_raw").collect()}
    assert found == {7: ("x/b", "x", "C", 9, None), 9: ("s" * 300 + "/t", None, None, 0, 0)}


def test_star_gainers_of_one_language(spark, small_root):
    events, details = (read_input(spark, small_root, n) for n in ("github_events_raw", "github_repos_raw"))
    rows = repos.daily_star_gainers(events, details, language="pYTHON", top=2).collect()
    assert rows and {r.language for r in rows} == {"Python"} and {r["rank"] for r in rows} <= {1, 2}


# ---------------------------------------------------------------- the whole run


def test_whole_run(spark, small_root, scratch, capfd):
    assert main(small_root, f"{scratch}/new") == 0  # nothing stored before
    wh = Warehouse(spark, f"{scratch}/new")
    first = {n: wh.table(n).count() for n in cycle.STORED}
    assert all(first.values()) and "mart_combined_trending" in capfd.readouterr().out
    feeds = [read_input(spark, small_root, n) for n in ("gh_event_pages", "hn_rankings", "hn_items")]
    result = cycle.run_cycle(wh, *feeds, CLOCK)
    rows = {r.table_name: r for r in result.tables.collect()}
    assert set(rows) == {*cycle.STORED, *marts.MART_NAMES} and not result.errors
    assert sum(r.checks for r in rows.values()) == 24 and not any(r.failed_checks for r in rows.values())
    assert (rows["github_events_raw"].row_count, rows["hn_stories_raw"].row_count) == (first["github_events_raw"], first["hn_stories_raw"])
    polls = sum(feed.select("poll_id").distinct().count() for feed in feeds[:2])
    assert rows["ingestion_log"].row_count == first["ingestion_log"] + polls == 2 * polls


def test_whole_run_reports_a_failure_in_each_stage(spark, small_root, scratch, monkeypatch):
    wh = given(spark, scratch, small_root, *cycle.STORED)
    wh.append("github_events_raw", wh.table("github_events_raw").limit(1))  # a repeated event, made for the test
    pages, rankings, items = (read_input(spark, small_root, n) for n in ("gh_event_pages", "hn_rankings", "hn_items"))
    monkeypatch.setattr(marts, "refresh_marts", lambda warehouse: 1 / 0)
    result = cycle.run_cycle(wh, pages, rankings.drop("ids"), items, CLOCK)
    assert set(result.errors) == {"hn_stories", "marts", "checks"}
    rows = {r.table_name: r for r in result.tables.collect()}
    assert rows["github_events_raw"].failed_checks == 1 and rows["mart_hn_summary"].row_count == 0
    assert quality.NOT_NULL_CHECKS and wh.table("ingestion_log").where("status = 'failed' AND error_message LIKE '%ids%'").count() == 1

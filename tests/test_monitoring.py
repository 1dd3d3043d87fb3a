"""Feed-health reports against hand-worked rows and a plain-Python version on the landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from feedmart import jobs
from feedmart.plans import monitoring
from feedmart.schemas import TABLES
from tests import brute

T0 = dt.datetime(2024, 5, 20, 12, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def feed_row(seq, poll, fetched, eid, created="2024-05-20T11:00:00Z"):
    return (seq, poll, fetched, eid, "PushEvent", (1, "someone"), (2, "o/r"), True, created, "{}")


def stored_row(eid, ingested):
    return (eid, "PushEvent", 1, "someone", 2, "o/r", True, T0, 2, ingested)


def test_poll_overlap_on_hand_worked_polls(spark):
    feed = spark.createDataFrame(
        [
            feed_row(1, 10, at(0), "a"),
            feed_row(2, 10, at(0), "b"),
            feed_row(3, 10, at(0), None),  # no id: not counted
            feed_row(4, 10, at(0), ""),
            feed_row(5, 20, at(60), "a"),  # seen in poll 10
            feed_row(6, 20, at(60), "c"),  # stored at minute 30, before this poll
            feed_row(6, 20, at(60), "c"),  # poll landed twice
            feed_row(7, 20, at(60), "d"),  # stored after this poll: new
            feed_row(8, 30, at(120), "a"),
            feed_row(9, 30, at(120), "d"),
        ],
        TABLES["gh_event_feed"],
    )
    stored = spark.createDataFrame(
        [stored_row("c", at(30)), stored_row("d", at(90)), stored_row("z", at(0))], TABLES["github_events_raw"]
    )
    got = {r.poll_id: r.asDict() for r in monitoring.poll_overlap(feed, stored).collect()}
    assert set(got) == {10, 20, 30}
    assert [got[10][k] for k in ("event_ids", "stored_before", "seen_earlier", "new_ids", "overlap_pct")] == [
        2, 0, 0, 2, 0.0]
    assert [got[20][k] for k in ("event_ids", "stored_before", "seen_earlier", "new_ids", "overlap_pct")] == [
        3, 1, 1, 1, 66.67]
    assert [got[30][k] for k in ("event_ids", "stored_before", "seen_earlier", "new_ids", "overlap_pct")] == [
        2, 1, 2, 0, 100.0]
    assert got[20]["fetched_at"] == at(60)


def story_row(seq, poll, fetched, sid, score, comments, kind="story"):
    return (seq, poll, fetched, sid, "t", "https://x.org/a", score, "by", comments, kind, 1716200000)


def test_story_score_velocity_on_hand_worked_polls(spark):
    feed = spark.createDataFrame(
        [
            story_row(1, 1, at(0), 7, 10, 2),
            story_row(2, 2, at(60), 7, 40, None),
            story_row(3, 3, at(120), 7, 70, 12),
            story_row(3, 3, at(120), 7, 70, 12),  # poll landed twice
            story_row(4, 1, at(0), 8, 5, 1),  # one observation only
            story_row(5, 2, at(60), 9, None, None, "job"),  # no score: not an observation
            story_row(6, 2, at(60), 0, 3, 3),  # no real id
            story_row(7, 2, at(60), None, 3, 3),
            story_row(8, 3, at(120), 10, 4, 1),
            story_row(9, 4, at(180), 10, 5, None),  # last end lacks comments
        ],
        TABLES["hn_story_feed"],
    )
    got = {r.hn_id: r.asDict() for r in monitoring.story_score_velocity(feed).collect()}
    assert set(got) == {7, 8, 10}
    s = got[7]
    assert (s["polls"], s["first_score"], s["last_score"], s["first_comments"], s["last_comments"]) == (3, 10, 70, 2, 12)
    assert (s["hours_observed"], s["score_per_hour"], s["comments_per_hour"]) == (2.0, 30.0, 5.0)
    assert (got[8]["polls"], got[8]["hours_observed"], got[8]["score_per_hour"]) == (1, 0.0, None)
    assert (got[10]["score_per_hour"], got[10]["comments_per_hour"]) == (1.0, None)


def test_actor_bot_share_on_hand_worked_rows(spark):
    def ev(eid, login, created):
        return (eid, "PushEvent", 1, login, 2, "o/r", True, created, 2, T0)

    day1, day2 = dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 2, 23, 59)
    events = spark.createDataFrame(
        [
            ev("1", "ci-runner[bot]", day1),
            ev("2", "ci-runner[bot]", day1),
            ev("3", "alice", day1),
            ev("4", None, day1),
            ev("5", "robot", day2),  # a human whose name merely ends in "bot"
            ev("6", "alice", None),  # no creation time: left out
        ],
        TABLES["github_events_raw"],
    )
    got = {r.day: r.asDict() for r in monitoring.actor_bot_share(events).collect()}
    d1 = got[day1.date()]
    assert [d1[k] for k in ("events", "bot_events", "human_events", "unknown_events", "bot_pct", "bot_actors",
                            "human_actors")] == [4, 2, 1, 1, 66.67, 1, 1]
    d2 = got[day2.date()]
    assert [d2[k] for k in ("events", "bot_events", "human_events", "bot_pct")] == [1, 0, 1, 0.0]


def brute_lags(root: str) -> dict[dt.date, list[float]]:
    """Lag of each event id, grouped by creation day, one record at a time."""
    first_fetch: dict[str, dt.datetime] = {}
    created: dict[str, tuple[int, dt.datetime]] = {}
    for r in brute.rows(root, "gh_event_feed"):
        eid = r["id"]
        if not eid:
            continue
        if eid not in first_fetch or r["fetched_at"] < first_fetch[eid]:
            first_fetch[eid] = r["fetched_at"]
        ts = brute.parse_iso(r["created_at"])
        if ts is not None and (eid not in created or r["seq"] < created[eid][0]):
            created[eid] = (r["seq"], ts)
    days: dict[dt.date, list[float]] = defaultdict(list)
    for eid, (_, ts) in created.items():
        days[ts.date()].append((first_fetch[eid] - ts).total_seconds())
    return days


def within_rank(values: list[float], got: float, p: float, accuracy: int) -> bool:
    """True when ``got`` is a value of the list whose rank is near the p-th quantile's."""
    n = len(values)
    slack = n / accuracy + 1
    at_most = sum(1 for v in values if v <= got)
    below = sum(1 for v in values if v < got)
    return got in values and at_most >= p * n - slack and below <= p * n + slack


@pytest.mark.parametrize("root_name", ["odd_root", "small_root", "medium_root"])
def test_late_event_lag_equals_plain_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = brute_lags(root)
    got = {r.day: r for r in jobs.late_event_lag(spark, root).collect()}
    assert set(got) == set(want)
    for day, lags in want.items():
        r = got[day]
        late = sum(1 for v in lags if v > monitoring.LATE_AFTER_SECONDS)
        assert (r.events, r.late_events) == (len(lags), late)
        assert r.late_pct == round(100.0 * late / len(lags), 2)
        assert math.isclose(r.min_lag_seconds, min(lags)) and math.isclose(r.max_lag_seconds, max(lags))
        for p, value in ((0.5, r.p50_lag_seconds), (0.9, r.p90_lag_seconds), (0.99, r.p99_lag_seconds)):
            assert within_rank(lags, value, p, monitoring.LAG_PERCENTILE_ACCURACY), (day, p, value)


def brute_title_changes(root: str) -> dict[int, dict]:
    """Retitled stories, one landed record at a time."""
    seen: dict[int, list[tuple]] = defaultdict(list)
    for r in brute.rows(root, "hn_story_feed"):
        title = (r["title"] or "").strip()
        if not r["id"] or not title:
            continue
        seen[r["id"]].append((r["fetched_at"], r["seq"], title))
    out = {}
    for sid, obs in seen.items():
        obs.sort()
        titles = {t for _, _, t in obs}
        if len(titles) < 2:
            continue
        first = obs[0][2]
        out[sid] = {
            "titles": len(titles),
            "observations": len(obs),
            "first_title": first,
            "last_title": obs[-1][2],
            "first_seen": obs[0][0],
            "changed_at": min(f for f, _, t in obs if t != first),
            "last_seen": obs[-1][0],
        }
    return out


@pytest.mark.parametrize("root_name", ["odd_root", "small_root", "medium_root"])
def test_story_title_changes_equal_plain_python(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    want = brute_title_changes(root)
    got = {r.hn_id: {k: v for k, v in r.asDict().items() if k != "hn_id"}
           for r in jobs.story_title_changes(spark, root).collect()}
    assert got == want


def test_story_title_changes_ignores_padding_and_blanks(spark):
    feed = spark.createDataFrame(
        [
            story_row(1, 1, at(0), 5, 1, 0),
            story_row(2, 2, at(60), 5, 2, 0),
            story_row(3, 1, at(0), 6, 1, 0),
            story_row(4, 2, at(60), 6, 2, 0),
        ],
        TABLES["hn_story_feed"],
    )
    titles = {1: "Show: a thing", 2: "　Show: a thing\t", 3: "Old name", 4: " "}
    feed = feed.join(spark.createDataFrame(list(titles.items()), "seq long, new_title string"), "seq").drop(
        "title").withColumnRenamed("new_title", "title").select(*TABLES["hn_story_feed"].fieldNames())
    assert monitoring.story_title_changes(feed).count() == 0


def test_run_failure_streaks_on_hand_worked_log(spark):
    def run(rid, pipeline, minute, status, error=None):
        return (rid, pipeline, "src", 0, 0, 0, status, error, at(minute), at(minute + 1))

    log = spark.createDataFrame(
        [
            run(1, "events", 0, "success"),
            run(2, "events", 10, "failed", "timeout"),
            run(3, "events", 20, "failed", "HTTP 502\nretry later"),
            run(4, "events", 30, "failed", ""),
            run(5, "events", 40, None),  # a run without a status ends the series
            run(6, "events", 50, "failed", "boom"),
            run(7, "stories", 5, "failed", "down"),  # another pipeline interleaved in time
            run(8, "stories", 15, "running"),
            run(9, "stories", 25, "failed", "down again"),
            run(10, "stories", 35, "failed", None),
            run(11, "events", 60, "success"),
        ],
        TABLES["ingestion_log"],
    )
    got = sorted(
        (r.pipeline, r.first_run_id, r.failed_runs, r.first_started_at, r.last_started_at, r.first_error)
        for r in monitoring.run_failure_streaks(log).collect()
    )
    assert got == [
        ("events", 2, 3, at(10), at(30), "timeout"),
        ("events", 6, 1, at(50), at(50), "boom"),
        ("stories", 7, 1, at(5), at(5), "down"),
        ("stories", 9, 2, at(25), at(35), "down again"),
    ]


def test_story_rank_history_on_hand_worked_rankings(spark):
    rankings = spark.createDataFrame(
        [
            (1, at(0), [5, 6, 7]),
            (1, at(0), [5, 6, 7]),  # poll landed twice
            (2, at(90), [6, 5]),
            (3, at(180), [9] + list(range(100, 130)) + [5]),  # 5 at rank 32: off the front page
            (4, at(240), []),
        ],
        TABLES["hn_rankings"],
    )
    got = {r.hn_id: r.asDict() for r in monitoring.story_rank_history(rankings).collect()}
    assert [got[5][k] for k in ("polls", "front_page_polls", "best_rank", "avg_rank", "hours_listed")] == [
        3, 2, 1, round((1 + 2 + 32) / 3, 2), 3.0]
    assert (got[5]["first_listed_at"], got[5]["last_listed_at"]) == (at(0), at(180))
    assert [got[6][k] for k in ("polls", "best_rank", "hours_listed")] == [2, 1, 1.5]
    assert [got[7][k] for k in ("polls", "best_rank", "hours_listed")] == [1, 3, 0.0]
    assert len(got) == 3 + 1 + 30


def test_actor_retention_on_hand_worked_rows(spark):
    def ev(eid, login, created):
        return (eid, "PushEvent", 1, login, 2, "o/r", True, created, 2, T0)

    d = [dt.datetime(2024, 5, day, 10) for day in range(1, 6)]
    events = spark.createDataFrame(
        [
            ev("1", "ann", d[0]),
            ev("2", "ann", d[0]),  # same day twice: one active day
            ev("3", "ann", d[2]),
            ev("4", "bob", d[0]),
            ev("5", "cy", d[1]),
            ev("6", "cy", d[2]),
            ev("7", None, d[3]),  # no login: left out
            ev("8", "bob", None),  # no time: left out
        ],
        TABLES["github_events_raw"],
    )
    got = sorted(
        (r.cohort_day.day, r.day_offset, r.cohort_actors, r.active_actors, r.retained_pct)
        for r in monitoring.actor_retention(events).collect()
    )
    assert got == [(1, 0, 2, 2, 100.0), (1, 2, 2, 1, 50.0), (2, 0, 1, 1, 100.0), (2, 1, 1, 1, 100.0)]

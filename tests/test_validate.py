"""Validation: hand-built edge cases and the whole feeds against a row-by-row version."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.operators import validate as v
from feedmart.schemas import GH_EVENT_FEED, HN_STORY_FEED
from feedmart.sources.warehouse import read_input
from tests import brute


def events(spark, recs):
    full = []
    for i, r in enumerate(recs):
        base = {"seq": i, "poll_id": 1, "fetched_at": None, "id": None, "type": None, "actor": None, "repo": None,
                "public": None, "created_at": None, "payload": None}
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, GH_EVENT_FEED)


def stories(spark, recs):
    full = []
    for i, r in enumerate(recs):
        base = {"seq": i, "poll_id": 1, "fetched_at": None, "id": None, "title": None, "url": None, "score": None,
                "by": None, "descendants": None, "type": None, "time": None}
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, HN_STORY_FEED)


def report(df):
    row = df.first()
    return (row.total, row.valid, row.invalid, row.duplicates_removed)


def test_two_good_events_one_with_empty_payload(spark):
    raw = events(spark, [{"id": "1", "type": "PushEvent", "created_at": "2024-05-01T10:00:00Z", "payload": "{}"},
                         {"id": "2", "type": "WatchEvent", "payload": '{"commits": []}'}])
    out = {r.event_id: r for r in v.validate_events(raw).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"].payload_size == 2 and out["2"].payload_size == 15
    assert str(out["1"].created_at) == "2024-05-01 10:00:00"
    assert report(v.event_validation_report(raw)) == (2, 2, 0, 0)


def test_missing_id_and_type_are_invalid(spark):
    raw = events(spark, [{"id": None, "type": "PushEvent"}, {"id": "", "type": "PushEvent"}, {"id": "7", "type": ""},
                         {"id": "0", "type": "PushEvent"}])
    assert [r.event_id for r in v.validate_events(raw).collect()] == ["0"]
    assert report(v.event_validation_report(raw)) == (4, 1, 3, 0)
    msgs = sorted((r.seq, r.message) for r in v.event_validation_issues(raw).collect())
    assert msgs == [(0, "Missing event id"), (1, "Missing event id"), (2, "Missing event_type for id=7")]


def test_first_copy_invalid_makes_later_copies_duplicates(spark):
    raw = events(spark, [{"id": "a"}, {"id": "a", "type": "PushEvent"}])
    assert v.validate_events(raw).count() == 0
    assert report(v.event_validation_report(raw)) == (2, 0, 1, 1)


def test_repeat_of_first_event_is_duplicate(spark):
    raw = events(spark, [{"id": "1", "type": "T"}, {"id": "2", "type": "T"}, {"id": "1", "type": "T"}])
    assert report(v.event_validation_report(raw)) == (3, 2, 0, 1)


def test_empty_inputs_give_zero_rows(spark):
    assert report(v.event_validation_report(events(spark, []))) == (0, 0, 0, 0)
    assert report(v.story_validation_report(stories(spark, []))) == (0, 0, 0, 0)
    assert v.validate_events(events(spark, [])).count() == 0


def test_event_times_and_defaults(spark):
    raw = events(spark, [
        {"id": "1", "type": "T", "created_at": "2024-01-15T10:00:00+02:00", "public": None},
        {"id": "2", "type": "T", "created_at": "junk", "public": False},
        {"id": "3", "type": "T", "created_at": "2024"},
        {"id": "4", "type": "T", "created_at": "2024-01-15 10:00:00.5"},
    ])
    out = {r.event_id: r for r in v.validate_events(raw).collect()}
    assert str(out["1"].created_at) == "2024-01-15 08:00:00" and out["1"].public is True
    assert out["2"].created_at is None and out["2"].public is False
    assert out["3"].created_at is None
    assert str(out["4"].created_at) == "2024-01-15 10:00:00.500000"


def test_stories_rules(spark):
    # Titles made up for the test: blanks of several kinds.
    raw = stories(spark, [
        {"id": 1, "title": " a ", "score": None, "descendants": None, "time": 0},
        {"id": 0, "title": "no id"},
        {"id": 2, "title": "\t"},
        {"id": 3, "title": "　 "},
        {"id": 1, "title": "again"},
        {"id": 4, "title": "job", "type": "job", "time": 1715539358},
    ])
    out = {r.hn_id: r for r in v.validate_stories(raw).collect()}
    assert set(out) == {1, 4}
    assert out[1].title == "a" and out[1].score == 0 and out[1].comment_count == 0
    assert out[1].story_type == "story" and out[1].time_posted is None
    assert out[4].story_type == "job" and str(out[4].time_posted) == "2024-05-12 18:42:38"
    assert report(v.story_validation_report(raw)) == (6, 2, 3, 1)
    msgs = sorted(r.message for r in v.story_validation_issues(raw).collect())
    assert msgs == ["Empty title for id=2", "Empty title for id=3"]


def _key_rows(rows, key):
    return Counter(tuple(sorted(r.items())) for r in rows)


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_events_match_row_by_row(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    recs = sorted(brute.rows(root, "gh_event_feed"), key=lambda r: r["seq"])
    want, counts, issues = brute.validate_events(recs)
    got = [r.asDict() for r in v.validate_events(read_input(spark, root, "gh_event_feed")).collect()]
    assert _key_rows(got, "event_id") == _key_rows(want, "event_id")
    row = v.event_validation_report(read_input(spark, root, "gh_event_feed")).first()
    assert (row.total, row.valid, row.invalid, row.duplicates_removed) == tuple(counts.values())
    got_issues = Counter((r.seq, r.message) for r in v.event_validation_issues(read_input(spark, root, "gh_event_feed")).collect())
    assert got_issues == Counter(issues)


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_stories_match_row_by_row(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    recs = sorted(brute.rows(root, "hn_story_feed"), key=lambda r: r["seq"])
    want, counts, issues = brute.validate_stories(recs)
    feed = read_input(spark, root, "hn_story_feed")
    got = [r.asDict() for r in v.validate_stories(feed).collect()]
    assert _key_rows(got, "hn_id") == _key_rows(want, "hn_id")
    row = v.story_validation_report(feed).first()
    assert (row.total, row.valid, row.invalid, row.duplicates_removed) == tuple(counts.values())
    assert Counter((r.seq, r.message) for r in v.story_validation_issues(feed).collect()) == Counter(issues)


def test_dedup_first_keeps_lowest_seq(spark, odd_root):
    feed = read_input(spark, odd_root, "gh_event_feed")
    got = {r.id: r.seq for r in v.dedup_first_events(feed).select("id", "seq").collect()}
    want = {}
    for r in brute.rows(odd_root, "gh_event_feed"):
        if r["id"]:
            want[r["id"]] = min(want.get(r["id"], r["seq"]), r["seq"])
    assert got == want


def test_dedup_does_not_depend_on_partitioning(spark, odd_root):
    feed = read_input(spark, odd_root, "gh_event_feed")
    a = Counter(v.dedup_first_events(feed).collect())
    b = Counter(v.dedup_first_events(feed.repartition(7, F.rand(3))).collect())
    assert a == b

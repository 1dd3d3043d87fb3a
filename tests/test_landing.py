"""Readers of landed pages, rankings and items, against row-by-row versions."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from feedmart.schemas import GH_EVENT_PAGES, HN_ITEMS, HN_RANKINGS
from feedmart.sources.landing import read_event_pages, select_top_stories
from feedmart.sources.warehouse import read_input
from tests import brute


def _event_key(r: dict):
    payload = r["payload"]
    if isinstance(payload, str):
        payload = json.loads(payload)
    return (r["poll_id"], r["page"], r["position"], r["id"], r["type"],
            None if r["actor"] is None else (r["actor"]["id"], r["actor"]["login"]),
            None if r["repo"] is None else (r["repo"]["id"], r["repo"]["name"]),
            r["public"], r["created_at"], json.dumps(payload, sort_keys=True))


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_event_pages_match_row_by_row(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = [r.asDict(recursive=True) for r in read_event_pages(read_input(spark, root, "gh_event_pages")).collect()]
    want = brute.read_event_pages(brute.rows(root, "gh_event_pages"))
    assert Counter(map(_event_key, got)) == Counter(map(_event_key, want))


def _page(poll, page, status, events):
    body = None if events is None else (events if isinstance(events, str) else json.dumps(events))
    return (poll, page, status, None, body)


def test_stop_rules(spark):
    # Event objects made up for the test.
    ev = [{"id": str(i), "type": "PushEvent"} for i in range(5)]
    pages = spark.createDataFrame([
        _page(1, 1, 200, ev), _page(1, 2, 200, []), _page(1, 3, 200, [{"id": "x", "type": "T"}]),
        _page(2, 1, 404, {"message": "Not Found"}), _page(2, 2, 200, ev),
        _page(3, 1, 200, ev[:2]), _page(3, 3, 200, ev[2:]),
        _page(4, 1, 200, ev[:1] + [{"id": None}, {"id": ""}, {"id": "0", "type": "T"}, {"id": "0", "type": "U"}]),
        _page(4, 2, 200, ev[:1]), _page(4, 3, 502, None),
        _page(5, 1, 200, '[{"id": "1", "ty'),
        _page(6, 1, 200, {"id": "9"}),
    ], GH_EVENT_PAGES)
    got = Counter((r.poll_id, r.page, r.id) for r in read_event_pages(pages, 3).collect())
    assert got == Counter([(1, 1, str(i)) for i in range(5)] + [(3, 1, "0"), (3, 1, "1")]
                          + [(4, 1, "0")])


def test_fewer_pages_read_with_smaller_limit(spark):
    ev = [{"id": "1", "type": "T"}]
    pages = spark.createDataFrame([_page(1, 1, 200, ev), _page(1, 2, 200, [{"id": "2", "type": "T"}])], GH_EVENT_PAGES)
    assert [r.id for r in read_event_pages(pages, 1).collect()] == ["1"]


def _row_key(r: dict):
    return tuple(sorted(r.items()))


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_top_stories_match_row_by_row(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = [r.asDict() for r in select_top_stories(read_input(spark, root, "hn_rankings"), read_input(spark, root, "hn_items")).collect()]
    want = brute.select_top_stories(brute.rows(root, "hn_rankings"), brute.rows(root, "hn_items"))
    assert Counter(map(_row_key, got)) == Counter(map(_row_key, want))


def test_limit_considers_only_twice_the_limit(spark):
    # Items made up for the test: a job, a missing item, a poll, then two stories.
    rankings = spark.createDataFrame([(1, None, [10, 11, 12, 13, 14])], HN_RANKINGS)
    items = spark.createDataFrame([
        (1, 10, None, json.dumps({"id": 10, "type": "job", "title": "j"})),
        (1, 12, None, json.dumps({"id": 12, "type": "poll", "title": "p"})),
        (1, 13, None, json.dumps({"id": 13, "type": "story", "title": "s", "time": 0})),
        (1, 14, None, json.dumps({"id": 14, "type": "story", "title": "t"})),
    ], HN_ITEMS)
    got = [(r.rank, r.id, r.time_posted) for r in select_top_stories(rankings, items, limit=2).collect()]
    assert got == [(4, 13, None)]


def test_null_and_deleted_items_are_skipped(spark):
    rankings = spark.createDataFrame([(1, None, [1, 2, 3, 4])], HN_RANKINGS)
    items = spark.createDataFrame([
        (1, 1, None, "null"),
        (1, 2, None, None),
        (1, 3, None, json.dumps({"id": 3, "deleted": True, "type": "story", "time": 5})),
        (1, 4, None, json.dumps({"id": 4, "dead": True, "type": "ask", "title": "  ", "score": 3})),
    ], HN_ITEMS)
    got = [(r.rank, r.id, r.title) for r in select_top_stories(rankings, items).collect()]
    assert got == [(4, 4, "  ")]


def test_odd_elements_and_quoted_numbers(spark):
    # A page and an item made up for the test.
    body = '[5, null, "x", {"id": 7, "type": "T", "actor": {"id": "12", "login": "a"}, "repo": {"id": "none", "name": "r"}}]'
    (event,) = read_event_pages(spark.createDataFrame([(1, 1, 200, None, body)], GH_EVENT_PAGES)).collect()
    assert (event.position, event.id, event.actor.id, event.actor.login, event.repo.id, event.repo.name) == (3, "7", 12, "a", None, "r")
    rankings = spark.createDataFrame([(1, None, [4])], HN_RANKINGS)
    items = spark.createDataFrame([(1, 4, None, '\n{"id": "4", "type": "ask", "title": "t", "score": "31", "time": "x"}')], HN_ITEMS)
    (story,) = select_top_stories(rankings, items).collect()
    assert (story.id, story.score, story.time) == (4, 31, None)


def test_text_of_an_object_is_no_event(spark):
    """Made-up pages whose elements are strings that hold an object's text, beside real objects."""
    pages = spark.createDataFrame([
        _page(1, 1, 200, ['{"id":"9"}']), _page(3, 1, 200, r'["\u007b\"id\":\"9\"}"]'),
        _page(2, 1, 200, ['{"id":"9"}', {"id": "1", "type": "T", "payload": {"text": '{"id":"8"}'}}, [], 3, None, {"id": 7}]),
    ], GH_EVENT_PAGES)
    assert {(r.poll_id, r.position, r.id) for r in read_event_pages(pages).collect()} == {(2, 1, "1"), (2, 5, "7")}

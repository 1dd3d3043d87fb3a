"""Plain-Python versions of the record-level operations, row by row.

They follow the documented rules one record at a time, the way a
single-threaded loader would, and serve as the brute-force reference the
Spark operators are tested against.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse_iso(text):
    if not text or not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def payload_size(text) -> int:
    try:
        value = json.loads(text) if text else None
    except ValueError:
        value = None
    return 2 if not value else len(json.dumps(value, ensure_ascii=False))


def epoch(t):
    if not t:
        return None
    return dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None)


def event_out(r: dict) -> dict:
    actor = r.get("actor") or {}
    repo = r.get("repo") or {}
    return {
        "event_id": r["id"],
        "event_type": r["type"],
        "actor_id": actor.get("id"),
        "actor_login": actor.get("login"),
        "repo_id": repo.get("id"),
        "repo_name": repo.get("name"),
        "public": True if r.get("public") is None else r["public"],
        "created_at": parse_iso(r.get("created_at")),
        "payload_size": payload_size(r.get("payload")),
    }


def validate_events(records: list[dict]):
    """(valid rows, counts, issues) for records already in arrival order."""
    seen, valid, issues = set(), [], []
    counts = {"total": 0, "valid": 0, "invalid": 0, "duplicates_removed": 0}
    for r in records:
        counts["total"] += 1
        rid = r.get("id")
        if rid is None or rid == "":
            counts["invalid"] += 1
            issues.append((r.get("seq"), "Missing event id"))
            continue
        if rid in seen:
            counts["duplicates_removed"] += 1
            continue
        seen.add(rid)
        if not r.get("type"):
            counts["invalid"] += 1
            issues.append((r.get("seq"), f"Missing event_type for id={rid}"))
            continue
        counts["valid"] += 1
        valid.append(event_out(r))
    return valid, counts, issues


def story_out(r: dict) -> dict:
    return {
        "hn_id": r["id"],
        "title": r["title"].strip(),
        "url": r.get("url"),
        "score": 0 if r.get("score") is None else r["score"],
        "author": r.get("by"),
        "comment_count": 0 if r.get("descendants") is None else r["descendants"],
        "story_type": "story" if r.get("type") is None else r["type"],
        "time_posted": epoch(r.get("time")),
    }


def validate_stories(records: list[dict]):
    seen, valid, issues = set(), [], []
    counts = {"total": 0, "valid": 0, "invalid": 0, "duplicates_removed": 0}
    for r in records:
        counts["total"] += 1
        rid = r.get("id")
        if not rid:
            counts["invalid"] += 1
            continue
        if rid in seen:
            counts["duplicates_removed"] += 1
            continue
        seen.add(rid)
        title = r.get("title")
        if title is None or title.strip() == "":
            counts["invalid"] += 1
            issues.append((r.get("seq"), f"Empty title for id={rid}"))
            continue
        counts["valid"] += 1
        valid.append(story_out(r))
    return valid, counts, issues


def by_poll(records: list[dict], order: str = "seq") -> dict:
    polls = defaultdict(list)
    for r in records:
        polls[r["poll_id"]].append(r)
    return {p: sorted(rs, key=lambda r: r[order]) for p, rs in sorted(polls.items())}


def insert_events(stored: list[dict], feed: list[dict]):
    """Sequential poll-by-poll insert: (table by id, {poll: (inserted, skipped)})."""
    table = {r["event_id"]: dict(r) for r in stored}
    counts = {}
    for poll, recs in by_poll(feed).items():
        valid, _, _ = validate_events(recs)
        ins = skip = 0
        for row in valid:
            if row["event_id"] in table:
                skip += 1
            else:
                table[row["event_id"]] = dict(row, ingested_at="clock")
                ins += 1
        counts[poll] = (ins, skip)
    return table, counts


def upsert_stories(stored: list[dict], polls: dict):
    """Sequential poll-by-poll upsert of already validated records per poll."""
    table = {r["hn_id"]: dict(r) for r in stored}
    counts = {}
    for poll, valid in polls.items():
        ins = skip = 0
        for row in valid:
            if row["hn_id"] in table:
                table[row["hn_id"]].update(score=row["score"], comment_count=row["comment_count"], ingested_at="clock")
                skip += 1
            else:
                table[row["hn_id"]] = dict(row, ingested_at="clock")
                ins += 1
        counts[poll] = (ins, skip)
    return table, counts


def read_event_pages(pages: list[dict], max_pages: int = 3) -> list[dict]:
    by = {(p["poll_id"], p["page"]): p for p in pages}
    out = []
    for poll in sorted({p["poll_id"] for p in pages}):
        seen = set()
        for page in range(1, max_pages + 1):
            p = by.get((poll, page))
            if p is None or p["status"] != 200 or p["body"] is None:
                break
            try:
                body = json.loads(p["body"])
            except ValueError:
                break
            if not isinstance(body, list) or not body:
                break
            for pos, e in enumerate(body):
                eid = e.get("id")
                if eid is None or eid == "":
                    continue
                eid = str(eid)
                if eid in seen:
                    continue
                seen.add(eid)
                actor, repo = e.get("actor"), e.get("repo")
                out.append({
                    "poll_id": poll, "page": page, "position": pos, "id": eid, "type": e.get("type"),
                    "actor": None if actor is None else {"id": actor.get("id"), "login": actor.get("login")},
                    "repo": None if repo is None else {"id": repo.get("id"), "name": repo.get("name")},
                    "public": e.get("public"), "created_at": e.get("created_at"),
                    "payload": None if "payload" not in e or e["payload"] is None else e["payload"],
                })
    return out


STORY_TYPES = {"story", "ask", "show"}


def select_top_stories(rankings: list[dict], items: list[dict], limit: int = 100) -> list[dict]:
    bodies = {(i["poll_id"], i["item_id"]): i["body"] for i in items}
    out = []
    for r in sorted(rankings, key=lambda r: r["poll_id"]):
        kept = 0
        for rank, item_id in enumerate(r["ids"][: 2 * limit], start=1):
            if kept >= limit:
                break
            body = bodies.get((r["poll_id"], item_id))
            if body is None:
                continue
            try:
                item = json.loads(body)
            except ValueError:
                continue
            if not isinstance(item, dict) or item.get("type") not in STORY_TYPES or not item.get("title"):
                continue
            kept += 1
            out.append({
                "poll_id": r["poll_id"], "rank": rank, "id": item.get("id"), "title": item.get("title"),
                "url": item.get("url"), "score": item.get("score"), "by": item.get("by"),
                "descendants": item.get("descendants"), "type": item.get("type"), "time": item.get("time"),
                "time_posted": epoch(item.get("time")),
            })
    return out

"""Merges and loaders: set-based results against a sequential poll-by-poll simulation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedmart.plans import ingest
from feedmart.schemas import TABLES
from feedmart.sources.warehouse import Warehouse, read_input
from tests import brute

CLOCK = dt.datetime(2024, 6, 1, 12, 0, 0)


def seeded(spark, folder, root, names):
    wh = Warehouse(spark, folder)
    for n in names:
        wh.seed(n, read_input(spark, root, n))
    return wh


def table_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _normalise(rows: dict) -> dict:
    return {key: {c: ("clock" if c == "ingested_at" and val == CLOCK else val) for c, val in row.items()}
            for key, row in rows.items()}


def _valid_story_polls(root):
    return {p: brute.validate_stories(recs)[0] for p, recs in brute.by_poll(brute.rows(root, "hn_story_feed")).items()}


# ---------------------------------------------------------------- loaders


def _expected_event_polls(root):
    read = brute.read_event_pages(brute.rows(root, "gh_event_pages"))
    table = {r["event_id"] for r in brute.rows(root, "github_events_raw")}
    polls = sorted({p["poll_id"] for p in brute.rows(root, "gh_event_pages")})
    out = {}
    for poll in polls:
        recs = sorted([r for r in read if r["poll_id"] == poll], key=lambda r: (r["page"], r["position"]))
        valid, _, _ = brute.validate_events([dict(r, payload=None if r["payload"] is None else "x") for r in recs])
        ins = sum(1 for r in valid if r["event_id"] not in table)
        table.update(r["event_id"] for r in valid)
        out[poll] = (len(recs), ins, len(valid) - ins)
    return out


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_event_loader_counts_per_poll(spark, request, scratch, root_name):
    root = request.getfixturevalue(root_name)
    wh = seeded(spark, scratch, root, ["github_events_raw", "ingestion_log"])
    result = ingest.run_event_loader(wh, read_input(spark, root, "gh_event_pages"), CLOCK)
    got = {r.poll_id: (r.records_fetched, r.records_inserted, r.records_skipped) for r in result.runs.collect()}
    assert got == _expected_event_polls(root)
    runs = wh.table("ingestion_log")
    base = brute.rows(root, "ingestion_log")
    assert runs.count() == len(base) + len(got)
    top = max((r["id"] for r in base), default=0)
    new = sorted((r.id, r.pipeline, r.source, r.status) for r in runs.where(F.col("id") > top).collect())
    assert [n[0] for n in new] == list(range(top + 1, top + 1 + len(got)))
    assert {n[1:] for n in new} == {("github_events", "github_api", "success")}
    again = ingest.run_event_loader(wh, read_input(spark, root, "gh_event_pages"), CLOCK)
    assert {r.records_inserted for r in again.runs.collect()} == {0}


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_story_loader_counts_and_counters(spark, request, scratch, root_name):
    root = request.getfixturevalue(root_name)
    wh = seeded(spark, scratch, root, ["hn_stories_raw", "ingestion_log"])
    result = ingest.run_story_loader(wh, read_input(spark, root, "hn_rankings"), read_input(spark, root, "hn_items"), CLOCK)
    chosen = brute.select_top_stories(brute.rows(root, "hn_rankings"), brute.rows(root, "hn_items"))
    polls = {}
    for rec in chosen:
        polls.setdefault(rec["poll_id"], []).append(rec)
    valid = {p: brute.validate_stories(sorted(rs, key=lambda r: r["rank"]))[0] for p, rs in sorted(polls.items())}
    want_table, want_counts = brute.upsert_stories(brute.rows(root, "hn_stories_raw"), valid)
    got = {r.poll_id: (r.records_fetched, r.records_inserted, r.records_skipped) for r in result.runs.collect()}
    want = {p: (len(polls.get(p, [])),) + want_counts.get(p, (0, 0)) for p in {r["poll_id"] for r in brute.rows(root, "hn_rankings")}}
    assert got == want
    assert _normalise(table_dict(wh.table("hn_stories_raw"), "hn_id")) == want_table


def test_job_goes_on_after_one_loader_fails(spark, scratch, odd_root):
    wh = seeded(spark, scratch, odd_root, ["github_events_raw", "hn_stories_raw", "ingestion_log"])
    pages = read_input(spark, odd_root, "gh_event_pages").withColumn(
        "body", F.when(F.col("page") > 0, F.raise_error(F.lit("landing store unavailable"))).otherwise(F.col("body")))
    job = ingest.run_all_loaders(wh, pages, read_input(spark, odd_root, "hn_rankings"),
                                 read_input(spark, odd_root, "hn_items"), CLOCK)
    assert job.failed
    rows = job.runs().collect()
    failed = [r for r in rows if r.pipeline == "github_events"]
    assert len(failed) == 1 and failed[0].status == "failed" and "landing store unavailable" in failed[0].error_message
    assert (failed[0].records_fetched, failed[0].records_inserted, failed[0].records_skipped) == (0, 0, 0)
    assert {r.status for r in rows if r.pipeline == "hn_stories"} == {"success"}
    statuses = {r.status for r in wh.table("ingestion_log").where(F.col("started_at") == F.lit(CLOCK)).collect()}
    assert statuses == {"failed", "success"}
    with pytest.raises(RuntimeError):
        job.raise_if_failed()


def test_unreadable_input_gives_one_failed_run(spark, scratch, odd_root):
    wh = Warehouse(spark, scratch)
    missing = read_input(spark, odd_root, "gh_event_pages").where(F.raise_error(F.lit("no such capture")).isNotNull())
    result = ingest.run_event_loader(wh, missing, CLOCK, raise_errors=False)
    assert "no such capture" in result.error
    (run,) = wh.table("ingestion_log").collect()
    assert (run.id, run.status, run.records_fetched, run.records_inserted) == (1, "failed", 0, 0)
    assert [r.status for r in result.runs.collect()] == ["failed"]


def test_unwritable_log_leaves_the_run_as_it_ended(spark, scratch, odd_root, monkeypatch):
    wh = Warehouse(spark, scratch)
    append = wh.append

    def refuse_log(name, *args, **more):
        if name == "ingestion_log":
            raise OSError("log is read-only")
        return append(name, *args, **more)

    monkeypatch.setattr(wh, "append", refuse_log)
    result = ingest.run_event_loader(wh, read_input(spark, odd_root, "gh_event_pages"), CLOCK)
    assert result.error is None
    runs = result.runs.collect()
    assert {r.status for r in runs} == {"success"}
    assert sum(r.records_inserted for r in runs) == wh.table("github_events_raw").count() > 0


def test_merge_writes_only_the_ranges_it_touches(spark, scratch):
    wh = Warehouse(spark, scratch)
    row = lambda id, score: spark.createDataFrame([(id, f"t{id}", None, score, None, 0, "story", None, CLOCK)], TABLES["hn_stories_raw"])
    wh.seed("hn_stories_raw", row(1, 1).unionByName(row(2, 2)).unionByName(row(900_000, 9)))
    before = set(wh.table("hn_stories_raw").inputFiles())
    for id, score in ((2, 20), (3, 30), (2, 21), (1_500_000, 15)):
        wh.merge("hn_stories_raw", row(id, score))
    assert len(before & set(wh.table("hn_stories_raw").inputFiles())) == 1
    wh.merge("hn_stories_raw", wh.table("hn_stories_raw").where("hn_id = 3").withColumn("score", F.lit(31)))
    assert {(r.hn_id, r.score) for r in wh.table("hn_stories_raw").collect()} == {(1, 1), (2, 21), (3, 31), (900_000, 9), (1_500_000, 15)}


def test_a_load_written_again_is_replaced(spark, scratch):
    wh = Warehouse(spark, scratch)
    runs = lambda *ids: spark.createDataFrame([(i, *[None] * 9) for i in ids], TABLES["ingestion_log"])
    wh.append("ingestion_log", runs(1, 2), "a")
    wh.append("ingestion_log", runs(3), "b")
    wh.append("ingestion_log", runs(4), "b")
    assert sorted(r.id for r in wh.table("ingestion_log").collect()) == [1, 2, 4]
    assert [r.id for r in wh.table("ingestion_log", without="a").collect()] == [4]


def test_stories_go_on_from_a_given_table(spark, small_root, scratch):
    """The given table is read in place until the first merge, and never changed."""
    given = read_input(spark, small_root, "hn_stories_raw")
    wh = Warehouse(spark, scratch, bases={"hn_stories_raw": f"{small_root}/hn_stories_raw.parquet"})
    one = given.limit(1).withColumn("score", F.lit(-5)).checkpoint()
    wh.merge("hn_stories_raw", one)
    assert wh.table("hn_stories_raw").count() == given.count()
    assert wh.table("hn_stories_raw").where("score = -5").count() == 1 and given.where("score = -5").count() == 0

"""Incremental ingest: the stream ends equal to the batch merge, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from feedmart.sources.warehouse import Warehouse, read_input
from feedmart.streaming import incremental

CLOCK = dt.datetime(2024, 6, 1)


def land_by_poll(root: str, table: str, folder: str, polls=None) -> list[int]:
    """Write one landing file per poll, in poll order; returns the polls written."""
    data = pq.read_table(f"{root}/{table}.parquet")
    all_polls = sorted(set(data.column("poll_id").to_pylist()))
    os.makedirs(folder, exist_ok=True)
    chosen = all_polls if polls is None else [p for p in all_polls if p in polls]
    for poll in chosen:
        part = data.filter(pc.equal(data.column("poll_id"), poll))
        pq.write_table(part, f"{folder}/{table}-{poll:012d}-{len(os.listdir(folder)):04d}.parquet")
    return all_polls


def no_clock(df):
    return {tuple(r) for r in df.drop("ingested_at").collect()}


def seeded(spark, folder, root, names):
    wh = Warehouse(spark, folder)
    for n in names:
        wh.seed(n, read_input(spark, root, n))
    return wh


@pytest.mark.parametrize("kind", ["events", "stories"])
def test_retried_batch_writes_once(spark, scratch, odd_root, kind):
    """Running one micro-batch twice, as foreachBatch may after a failure, leaves one copy."""
    table, feed = ("github_events_raw", "gh_event_feed") if kind == "events" else ("hn_stories_raw", "hn_story_feed")
    wh = seeded(spark, scratch, odd_root, [table, "ingestion_log"])
    handler = incremental._event_batch(wh, "t") if kind == "events" else incremental._story_batch(wh, "t")
    batch = read_input(spark, odd_root, feed)
    handler(batch, 0)
    once = no_clock(wh.table(table)), wh.table("ingestion_log").count()
    handler(batch, 0)
    twice = no_clock(wh.table(table)), wh.table("ingestion_log").count()
    assert once == twice
    log = wh.table("ingestion_log")
    assert log.count() == log.select("id").distinct().count()
    newest = log.orderBy(F.col("id").desc()).first()
    assert newest.records_fetched == batch.count()


def land(spark, folder: str, feed: str, *files: list[dict]) -> None:
    """Write each list of made-up records as one landed file, in this order."""
    from feedmart.schemas import TABLES
    os.makedirs(folder, exist_ok=True)
    for records in files:
        rows = [tuple(r.get(f) for f in TABLES[feed].fieldNames()) for r in records]
        part = spark.createDataFrame(rows, TABLES[feed]).toArrow()
        path = f"{folder}/{len(os.listdir(folder)):04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + len(os.listdir(folder)),) * 2)


def story(seq, poll_id, title, score, id=7):
    return {"seq": seq, "poll_id": poll_id, "id": id, "title": title, "score": score}


def test_late_and_split_polls_of_stories(spark, scratch):
    """The latest poll's counters and the earliest poll's title stand, whatever lands first."""
    wh = Warehouse(spark, f"{scratch}/wh")
    land(spark, f"{scratch}/in", "hn_story_feed",
         [story(20, 2, "B", 20)], [story(10, 1, "A", 10)],
         [story(30, 3, " ", 30)], [story(31, 3, "C", 31)])  # poll 3's first copy has no title, so poll 3 keeps none
    incremental.start_story_ingest(wh, f"{scratch}/in", f"{scratch}/c1", max_files_per_trigger=1).awaitTermination()
    assert [(r.title, r.score) for r in wh.table("hn_stories_raw").collect()] == [("A", 20)]
    # A second stream, with a checkpoint of its own, adds to the first one's rows.
    land(spark, f"{scratch}/more", "hn_story_feed", [story(40, 4, "D", 40), story(41, 4, "New", 1, id=8)])
    incremental.start_story_ingest(wh, f"{scratch}/more", f"{scratch}/c2").awaitTermination()
    assert {(r.hn_id, r.title, r.score) for r in wh.table("hn_stories_raw").collect()} == {(7, "A", 40), (8, "New", 1)}
    runs = wh.table("ingestion_log").collect()
    assert sorted(r.id for r in runs) == [1, 2, 3, 4, 5]


def test_split_poll_and_second_stream_of_events(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    event = lambda seq, id, type: {"seq": seq, "poll_id": 1, "id": id, "type": type}
    land(spark, f"{scratch}/in", "gh_event_feed", [event(1, "e1", "T"), event(2, "e2", None)], [event(3, "e2", "T")])
    incremental.start_event_ingest(wh, f"{scratch}/in", f"{scratch}/c1", max_files_per_trigger=1).awaitTermination()
    assert {r.event_id for r in wh.table("github_events_raw").collect()} == {"e1"}
    land(spark, f"{scratch}/more", "gh_event_feed", [event(4, "e3", "T")])
    incremental.start_event_ingest(wh, f"{scratch}/more", f"{scratch}/c2").awaitTermination()
    assert {r.event_id for r in wh.table("github_events_raw").collect()} == {"e1", "e3"}

"""Incremental ingest of landed record files with Structured Streaming.

Landed event or story records are read as a file stream with an explicit
schema. Each micro-batch is validated poll by poll and merged exactly as the
batch merges do; there is no watermark, since late records must always be
accepted. Progress lives in the stream's checkpoint, so a stopped stream
resumes where it left off. A micro-batch is read by several actions (the
count, the merge, the audit row), so it is persisted for the handler's
duration instead of re-reading its files each time; a lost cached block is
recomputed from the files.

``foreachBatch`` is at-least-once: a batch may run again after a failure.
What it appends (events, sightings, the audit row) is therefore one load of its
table, named after the stream's id, which its checkpoint holds, and the batch.
A retry reads the tables without it and writes it anew; a stream with a new
checkpoint has a new id and touches no other stream's loads.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.merge import append_run_log, insert_sighted_events, upsert_sighted_stories
from feedmart.operators.validate import judge_events, judge_stories
from feedmart.schemas import EVENT_LOADER, GH_EVENT_FEED, HN_STORY_FEED, STORY_LOADER
from feedmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def landed_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet record files in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _handler(warehouse: Warehouse, name: str, checkpoint: str | None, judge, merge, labels: tuple[str, str]):
    """Merges one micro-batch and audits it."""
    stream_id = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if checkpoint and not stream_id:
            stream_id.append(warehouse.spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"])
        load = "-".join(["stream", name, *stream_id, f"{batch_id:012d}"])
        clock = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fetched = batch.count()
            totals = merge(warehouse, judge(batch, batch=["poll_id"], keep=["poll_id", "seq"]), clock, load)
            append_run_log(warehouse, *labels, fetched, totals.inserted, totals.skipped,
                           started_at=clock, finished_at=dt.datetime.now(dt.timezone.utc), load=load)
        finally:
            batch.unpersist()
        log.info("%s stream batch %d: %d inserted, %d skipped", name, batch_id, totals.inserted, totals.skipped)

    return handle


def _event_batch(warehouse: Warehouse, name: str, checkpoint: str | None = None, merge=insert_sighted_events):
    return _handler(warehouse, name, checkpoint, judge_events, merge, EVENT_LOADER)


def _story_batch(warehouse: Warehouse, name: str, checkpoint: str | None = None):
    return _handler(warehouse, name, checkpoint, judge_stories, upsert_sighted_stories, STORY_LOADER)


def start_event_ingest(warehouse: Warehouse, folder: str, checkpoint: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True, name: str = "events",
                       merge=insert_sighted_events):
    """Start streaming landed event records in ``folder`` into ``github_events_raw``.

    ``merge`` stores a micro-batch's judged events, and may do more with them.
    """
    warehouse.ensure("github_events_raw")
    warehouse.ensure("ingestion_log")
    stream = landed_stream(warehouse.spark, folder, GH_EVENT_FEED, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_event_batch(warehouse, name, checkpoint, merge)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_story_ingest(warehouse: Warehouse, folder: str, checkpoint: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True, name: str = "stories"):
    """Start streaming landed story records in ``folder`` into ``hn_stories_raw``."""
    warehouse.ensure("hn_stories_raw")
    warehouse.ensure("ingestion_log")
    stream = landed_stream(warehouse.spark, folder, HN_STORY_FEED, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_story_batch(warehouse, name, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

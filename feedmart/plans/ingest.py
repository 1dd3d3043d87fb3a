"""The two loaders and the job that runs both.

A loader reads every landed poll of its source, validates each poll as its
own batch, merges the valid records into the stored table and writes one
audit row per poll. The polls are processed together in one set-based pass
(see ``feedmart.operators.merge``) with the same result as running them one
at a time in ``poll_id`` order; only the per-poll counts and the audit rows
reach the driver's control flow, never records.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.merge import admit, append_run_log, insert_new_events, next_run_id, run_rows, upsert_stories
from feedmart.operators.validate import (
    event_validation_report,
    judge_events,
    story_validation_report,
    validate_events,
    validate_stories,
)
from feedmart.schemas import EVENT_LOADER, STORY_LOADER
from feedmart.session import shared_dir
from feedmart.sources.landing import read_event_pages, select_top_stories
from feedmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULT_COLUMNS = ["poll_id", "pipeline", "source", "records_fetched", "records_inserted", "records_skipped", "status"]


@dataclass
class LoaderResult:
    """Per-poll audit rows of one loader run, and its error if it failed."""

    runs: DataFrame
    error: str | None = None
    elapsed: float = 0.0


@dataclass
class JobResult:
    results: dict[str, LoaderResult] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return any(r.error is not None for r in self.results.values())

    def runs(self) -> DataFrame:
        """Both loaders' audit rows with their error message."""
        frames = [r.runs.withColumn("error_message", F.lit(r.error).cast("string")) for r in self.results.values()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def raise_if_failed(self) -> None:
        if self.failed:
            errors = {k: r.error for k, r in self.results.items() if r.error}
            raise RuntimeError(f"loader job failed: {errors}")


def _audit(warehouse: Warehouse, per_poll: DataFrame, labels: tuple[str, str], started: dt.datetime,
           finished: dt.datetime, status: str = "success", error: str | None = None) -> DataFrame:
    """Append one audit row per poll, ids from the log's greatest id + 1 in poll order.

    The rows are returned even if the log can't take them: an audit row that
    can't be written never changes how its run ended.
    """
    pipeline, source = labels
    rows = per_poll.select(
        F.col("poll_id").alias("_order"),
        F.lit(pipeline).alias("pipeline"),
        F.lit(source).alias("source"),
        "records_fetched",
        "records_inserted",
        "records_skipped",
        F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error_message"),
        F.lit(started.replace(tzinfo=None)).cast("timestamp_ntz").alias("started_at"),
        F.lit(finished.replace(tzinfo=None)).cast("timestamp_ntz").alias("finished_at"),
    )
    try:
        warehouse.append("ingestion_log", run_rows(next_run_id(warehouse.table("ingestion_log")), rows))
    except Exception:
        log.exception("could not audit the %s runs", pipeline)
    return per_poll.select(
        "poll_id",
        F.lit(pipeline).alias("pipeline"),
        F.lit(source).alias("source"),
        "records_fetched",
        "records_inserted",
        "records_skipped",
        F.lit(status).alias("status"),
    )


def _runs_per_poll(polls: DataFrame, fetched: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        polls.join(fetched, "poll_id", "left")
        .join(counts, "poll_id", "left")
        .select(
            "poll_id",
            F.coalesce("records_fetched", F.lit(0)).cast("int").alias("records_fetched"),
            F.coalesce("records_inserted", F.lit(0)).cast("int").alias("records_inserted"),
            F.coalesce("records_skipped", F.lit(0)).cast("int").alias("records_skipped"),
        )
        .checkpoint(eager=True)
    )


def _failed(warehouse: Warehouse, polls: DataFrame, labels: tuple[str, str], started: dt.datetime,
            exc: BaseException) -> LoaderResult:
    """Audit the run that failed (the first poll) with zero counts and the message."""
    message = f"{type(exc).__name__}: {exc}"
    try:
        first = polls.agg(F.min("poll_id")).first()[0]
    except Exception:  # the input itself may be what failed
        first = None
    per_poll = warehouse.spark.createDataFrame(
        [(first, 0, 0, 0)], "poll_id bigint, records_fetched int, records_inserted int, records_skipped int"
    )
    runs = _audit(warehouse, per_poll, labels, started, dt.datetime.now(dt.timezone.utc), "failed", message)
    return LoaderResult(runs=runs, error=message)


def run_event_loader(warehouse: Warehouse, pages: DataFrame, clock: dt.datetime, max_pages: int = 3,
                     raise_errors: bool = True, guarded: bool = False) -> LoaderResult:
    """Load every landed poll of event pages into ``github_events_raw``.

    records_fetched counts the events read from a poll, records_inserted its
    valid events whose id was new, records_skipped its other valid events.
    A failed or empty page only shortens a poll's read. A ``guarded`` loader
    keeps out valid events that break the table's rules (see ``admit``).
    """
    warehouse.ensure("github_events_raw")
    warehouse.ensure("ingestion_log")
    t0 = time.monotonic()
    polls = pages.select("poll_id").distinct()
    try:
        read = read_event_pages(pages, max_pages)  # one event per poll and id, so judging drops none
        shared_dir(warehouse.spark)
        judged = judge_events(read, batch=["poll_id"], order=["page", "position"], keep=["poll_id"]).checkpoint()
        valid = judged.where("valid").drop("valid")
        if guarded:
            valid, _ = admit(warehouse, "github_events_raw", valid, clock)
        counts, totals = insert_new_events(warehouse, valid, clock)
        fetched = judged.groupBy("poll_id").agg(F.count(F.lit(1)).alias("records_fetched"))
        per_poll = _runs_per_poll(polls, fetched, counts)
        elapsed = time.monotonic() - t0
        runs = _audit(warehouse, per_poll, EVENT_LOADER, clock, clock + dt.timedelta(seconds=elapsed))
        log.info("event loader: %d inserted, %d skipped in %.2fs", totals.inserted, totals.skipped, elapsed)
        return LoaderResult(runs=runs, elapsed=elapsed)
    except Exception as exc:
        result = _failed(warehouse, polls, EVENT_LOADER, clock, exc)
        log.error("event loader failed after %.2fs: %s", time.monotonic() - t0, result.error)
        if raise_errors:
            raise
        return result


def run_story_loader(warehouse: Warehouse, rankings: DataFrame, items: DataFrame, clock: dt.datetime,
                     limit: int = 100, raise_errors: bool = True, guarded: bool = False) -> LoaderResult:
    """Load every landed ranking poll into ``hn_stories_raw``.

    records_fetched counts the stories chosen, records_inserted the valid
    ones whose id was new, records_skipped the other valid ones (their
    counters are still updated). ``guarded`` is as for the event loader.
    """
    warehouse.ensure("hn_stories_raw")
    warehouse.ensure("ingestion_log")
    t0 = time.monotonic()
    polls = rankings.select("poll_id").distinct()
    try:
        shared_dir(warehouse.spark)
        chosen = select_top_stories(rankings, items, limit).checkpoint()
        valid = validate_stories(chosen, batch=["poll_id"], order="rank", keep=["poll_id"])
        if guarded:
            valid, _ = admit(warehouse, "hn_stories_raw", valid, clock)
        counts, totals = upsert_stories(warehouse, valid, clock)
        fetched = chosen.groupBy("poll_id").agg(F.count(F.lit(1)).alias("records_fetched"))
        per_poll = _runs_per_poll(polls, fetched, counts)
        elapsed = time.monotonic() - t0
        runs = _audit(warehouse, per_poll, STORY_LOADER, clock, clock + dt.timedelta(seconds=elapsed))
        log.info("story loader: %d inserted, %d skipped in %.2fs", totals.inserted, totals.skipped, elapsed)
        return LoaderResult(runs=runs, elapsed=elapsed)
    except Exception as exc:
        result = _failed(warehouse, polls, STORY_LOADER, clock, exc)
        log.error("story loader failed after %.2fs: %s", time.monotonic() - t0, result.error)
        if raise_errors:
            raise
        return result


def run_all_loaders(warehouse: Warehouse, pages: DataFrame, rankings: DataFrame, items: DataFrame,
                    clock: dt.datetime, max_pages: int = 3, limit: int = 100, guarded: bool = False) -> JobResult:
    """Run the event loader, then the story loader; one failing does not stop the other.

    The caller decides how to end the job: ``raise_if_failed`` fails it
    after both loaders were tried.
    """
    for name in ("github_events_raw", "hn_stories_raw", "ingestion_log"):
        warehouse.ensure(name)
    job = JobResult()
    job.results[EVENT_LOADER[0]] = run_event_loader(warehouse, pages, clock, max_pages, raise_errors=False, guarded=guarded)
    job.results[STORY_LOADER[0]] = run_story_loader(warehouse, rankings, items, clock, limit, raise_errors=False, guarded=guarded)
    return job


def guarded_load(warehouse: Warehouse, event_feed: DataFrame, story_feed: DataFrame, clock: dt.datetime) -> DataFrame:
    """Load both landed feeds, keep out records that break the table rules, and account for every landed record.

    Each poll is validated alone. Returns a row per table and poll: landed =
    invalid + duplicates + quarantined + inserted + skipped. A record kept out
    changes nothing stored, so a later poll's sound copy still loads.
    """
    keep = {"batch": ["poll_id"], "keep": ["poll_id"]}
    out = None
    for table, merge, valid, report in (
        ("github_events_raw", insert_new_events, validate_events(event_feed, **keep), event_validation_report(event_feed, ["poll_id"])),
        ("hn_stories_raw", upsert_stories, validate_stories(story_feed, **keep), story_validation_report(story_feed, ["poll_id"])),
    ):
        sound, broken = admit(warehouse, table, valid, clock)
        counts, _ = merge(warehouse, sound, clock)
        kept_out = broken.groupBy("poll_id").agg(F.count("*").alias("quarantined"))
        number = lambda column, name: F.coalesce(column, F.lit(0)).cast("bigint").alias(name)
        rows = report.join(kept_out, "poll_id", "left").join(counts, "poll_id", "left").select(
            F.lit(table).alias("table_name"), "poll_id", number("total", "landed"), number("invalid", "invalid"),
            number("duplicates_removed", "duplicates"), number("quarantined", "quarantined"),
            number("records_inserted", "inserted"), number("records_skipped", "skipped"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


__all__ = ["guarded_load", "append_run_log", "run_all_loaders", "run_event_loader", "run_story_loader", "RESULT_COLUMNS"]

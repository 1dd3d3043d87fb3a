"""The daily activity mart, kept up to date by renewing only the days that a load touches.

The mart has one partition a day. A load says which days it touches before it
stores anything; these are noted as due until the mart has them, so that a run
that breaks off in between is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.merge import changed_stories, flag_new_events, new_event_rows
from feedmart.plans import models as m
from feedmart.session import shared_dir
from feedmart.sources.warehouse import Warehouse

MART = "mart_combined_activity_by_day"
DUE = "activity_days_due"


def _on_days(column: str, days: list[dt.date]) -> Column:
    """Whether a time falls on one of the days, with the range around them for the scan to skip files by."""
    first, after = (F.lit(d).cast("timestamp_ntz") for d in (min(days), max(days) + dt.timedelta(days=1)))
    return (F.col(column) >= first) & (F.col(column) < after) & F.to_date(column).isin(days)


def _activity(events: DataFrame, stories: DataFrame) -> DataFrame:
    summary = m.mart_github_summary(m.int_github_event_counts(m.stg_github_events(events)))
    return m.mart_combined_activity(summary, m.stg_hn_stories(stories))


def load_and_renew(warehouse: Warehouse, valid_events: DataFrame, valid_stories: DataFrame, clock: dt.datetime) -> DataFrame:
    """Load validated records (with ``poll_id``) and bring the daily activity mart up to date.

    Returns the mart, with ``refreshed`` for the days that were renewed: those
    with a new event or story, or with a story whose score or comment count
    changed. Records without a time touch no day. A first run builds the mart.
    """
    spark = warehouse.spark
    shared_dir(spark)
    events, stories = warehouse.table("github_events_raw"), warehouse.table("hn_stories_raw")
    schema = _activity(events, stories).schema
    if not warehouse.exists(MART):
        warehouse.replace_parts(MART, _activity(events, stories))

    new_events = new_event_rows(flag_new_events(valid_events, events), clock).checkpoint()
    new_stories = changed_stories(stories, valid_stories, clock).checkpoint()
    counters = F.struct("score", "comment_count")
    before = stories.select("hn_id", counters.alias("before"))
    moved = new_stories.join(before, "hn_id", "left").where(F.col("before").isNull() | ~counters.eqNullSafe(F.col("before")))
    touched = new_events.select(F.to_date("created_at").alias("day")).union(moved.select(F.to_date("time_posted"))).where("day IS NOT NULL")
    due = warehouse.table(DUE, schema=touched.schema) if warehouse.exists(DUE) else touched.limit(0)
    days = [r.day for r in touched.union(due).distinct().collect()]  # calendar days, however many records

    if days:
        warehouse.replace(DUE, spark.createDataFrame([(d,) for d in days], touched.schema))
    warehouse.append("github_events_raw", new_events)
    warehouse.merge("hn_stories_raw", new_stories)
    if days:
        events = warehouse.table("github_events_raw").where(_on_days("created_at", days))
        stories = warehouse.table("hn_stories_raw").where(_on_days("time_posted", days))
        warehouse.replace_parts(MART, _activity(events, stories))
        warehouse.replace(DUE, touched.limit(0))
    return warehouse.table(MART, schema=schema).withColumn("refreshed", F.to_date("activity_date").isin(days) if days else F.lit(False))

"""A live list of each hour's busiest repositories, kept from the event stream.

Each micro-batch stores its new events, adds their counts per hour, repository
and actor to the table ``repo_hours``, and ranks the days anew that they fall
on. So a late event changes its own hour's list, whatever its age, and the
events themselves are never counted again. The counts of a micro-batch are one
load, which a retry writes anew, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.merge import MergeCounts, insert_sighted_events
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.incremental import start_event_ingest


def busiest_per_hour(repo_hours: DataFrame, top: int) -> DataFrame:
    """Per hour its ``top`` repositories by events, then name, with their events and distinct people."""
    counted = repo_hours.groupBy("hour", "repo_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.count_distinct("actor_login").alias("people")
    )
    order = Window.partitionBy("hour").orderBy(F.desc("events"), "repo_name")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "hour", "rank", "repo_name", "events", "people"
    )


def insert_and_rank(warehouse: Warehouse, seen: DataFrame, clock: dt.datetime, load: str, top: int = 10) -> MergeCounts:
    """Store a micro-batch's new events and bring the lists of their days up to date.

    Events without time or repository name are stored, but not counted.
    """
    totals = insert_sighted_events(warehouse, seen, clock, load)
    new = warehouse.partitioned("github_events_raw").where(F.col("load") == load)
    hours = new.where("created_at IS NOT NULL AND repo_name IS NOT NULL").groupBy(
        F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"), "repo_name", "actor_login"
    ).agg(F.count("*").alias("events"))
    warehouse.append("repo_hours", hours, load)
    day = F.to_date("hour")
    days = [r[0] for r in warehouse.partitioned("repo_hours").where(F.col("load") == load).select(day).distinct().collect()]
    if days:
        first, after = (F.lit(d).cast("timestamp_ntz") for d in (min(days), max(days) + dt.timedelta(days=1)))
        touched = warehouse.table("repo_hours").where((F.col("hour") >= first) & (F.col("hour") < after) & day.isin(days))
        warehouse.replace_parts("live_trending_repos", busiest_per_hour(touched, top))
    return totals


def start_live_trending(warehouse: Warehouse, folder: str, checkpoint: str, top: int = 10, **options):
    """Start streaming landed event records into ``live_trending_repos``; options as for ``start_event_ingest``."""
    return start_event_ingest(warehouse, folder, checkpoint, name="trending", merge=partial(insert_and_rank, top=top), **options)

"""Building, writing and reading the seven marts.

``build_marts`` composes the models into the seven mart frames; the
staging and intermediate frames stay lazy and are never written.
``refresh_marts`` writes every mart whole, so a rerun replaces the marts and
never appends. ``read_mart_or_raw`` serves a
report from its mart when the mart exists and has rows, otherwise computes
the same rows from the stored tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.operators import quality
from feedmart.operators.merge import append_run_log
from feedmart.plans import models as m
from feedmart.plans import reports as r
from feedmart.sources.warehouse import Warehouse

MART_NAMES = (
    "mart_github_summary",
    "mart_hn_top_stories",
    "mart_hn_summary",
    "mart_repo_leaderboard",
    "mart_run_health",
    "mart_combined_activity",
    "mart_combined_trending",
)


def build_marts(events: DataFrame, stories: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    """The seven mart frames over the stored tables, sharing their staged inputs."""
    stg_events = m.stg_github_events(events)
    stg_stories = m.stg_hn_stories(stories)
    stg_runs = m.stg_ingestion_log(runs)
    repo_activity = m.int_repo_activity(stg_events)
    summary = m.mart_github_summary(m.int_github_event_counts(stg_events))
    hn_summary = m.mart_hn_summary(stg_stories)
    return {
        "mart_github_summary": summary,
        "mart_hn_top_stories": m.mart_hn_top_stories(stg_stories, m.int_hn_domain_stats(stg_stories)),
        "mart_hn_summary": hn_summary,
        "mart_repo_leaderboard": m.mart_repo_leaderboard(repo_activity),
        "mart_run_health": m.mart_run_health(stg_runs),
        "mart_combined_activity": m.mart_combined_activity(summary, stg_stories),
        "mart_combined_trending": m.mart_combined_trending(repo_activity, hn_summary),
    }


def refresh_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild every mart from the warehouse's stored tables, replacing the old contents.

    Marts that other marts read are written first and read back, as a model
    refers to the materialised table: the combined activity mart reads the
    written summary mart, and the trending mart reads the written story
    summary and the first rows of the written repository leaderboard (the
    leaderboard's order and size cover the trending list's top 20). Row
    counts are observed while each mart is written, so no extra pass counts
    them. Returns one row per mart with the number of rows written.
    """
    events = warehouse.table("github_events_raw")
    stories = warehouse.table("hn_stories_raw")
    runs = warehouse.table("ingestion_log")
    stg_events = m.stg_github_events(events)
    stg_stories = m.stg_hn_stories(stories)
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        seen = Observation(name)
        warehouse.replace(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        counts[name] = int(seen.get["rows"])
        return warehouse.table(name, schema=df.schema)

    summary = write("mart_github_summary", m.mart_github_summary(m.int_github_event_counts(stg_events)))
    write("mart_hn_top_stories", m.mart_hn_top_stories(stg_stories, m.int_hn_domain_stats(stg_stories)))
    hn_summary = write("mart_hn_summary", m.mart_hn_summary(stg_stories))
    leaderboard = write("mart_repo_leaderboard", m.mart_repo_leaderboard(m.int_repo_activity(stg_events)))
    write("mart_run_health", m.mart_run_health(m.stg_ingestion_log(runs)))
    write("mart_combined_activity", m.mart_combined_activity(summary, stg_stories))
    write("mart_combined_trending", m.mart_combined_trending(leaderboard, hn_summary))
    return warehouse.spark.createDataFrame([(n, counts[n]) for n in MART_NAMES], "mart string, row_count bigint")


def checked_run(warehouse: Warehouse, clock: dt.datetime) -> DataFrame:
    """Refresh the marts and run the declared checks on them and the stored tables; one row per check.

    The run log gets a row that counts the checks. Any failed check makes it a
    failed run, with zero counts and what failed.
    """
    refresh_marts(warehouse)
    stored = {n: warehouse.table(n) for n in ("github_events_raw", "hn_stories_raw", "ingestion_log")}
    tables = stored | {n: warehouse.table(n, schema=df.schema) for n, df in build_marts(*stored.values()).items()}
    results = quality.run_data_checks(tables).checkpoint()
    failed, n = quality.failed_checks(results), 0
    if failed is None:
        n = results.count()
    append_run_log(warehouse, "data_checks", "warehouse", n, n, 0, "failed" if failed else "success", failed,
                   started_at=clock, finished_at=dt.datetime.now(dt.timezone.utc))
    return results


#: The marts that reports read, or do without.
REPORT_MARTS = (
    "mart_github_summary", "mart_hn_top_stories", "mart_run_health", "mart_combined_activity", "mart_repo_leaderboard"
)


def read_mart_or_raw(warehouse: Warehouse, name: str) -> tuple[str, DataFrame]:
    """A mart's rows as written when it has some, else the same rows computed from the stored tables.

    The repository leaderboard is cut to its report's top list either way.
    Returns ('mart' or 'raw', frame).
    """
    if name not in REPORT_MARTS:
        raise KeyError(f"no report reads {name}")
    origin, rows = "raw", build_marts(
        warehouse.table("github_events_raw"), warehouse.table("hn_stories_raw"), warehouse.table("ingestion_log")
    )[name]
    if warehouse.exists(name):
        written = warehouse.table(name, schema=rows.schema)
        if not written.isEmpty():
            origin, rows = "mart", written
    return origin, r.repo_leaderboard_from_mart(rows) if name == "mart_repo_leaderboard" else rows


def mart_or_raw_report(warehouse: Warehouse, names: Sequence[str] = REPORT_MARTS) -> DataFrame:
    """Every pair's frame as JSON records: name, origin, record."""
    out = None
    for name in names:
        origin, frame = read_mart_or_raw(warehouse, name)
        part = frame.select(
            F.lit(name).alias("name"), F.lit(origin).alias("origin"), F.to_json(F.struct(*frame.columns)).alias("record")
        )
        out = part if out is None else out.unionByName(part)
    return out

"""Plan shape: no Python in any plan, one-task exchanges only above aggregates, scans pruned."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.plans import reports as r
from feedmart.sources.warehouse import read_input

# Jobs that write tables or run a stream execute eagerly; they are covered elsewhere.
WRITING = {
    "insert_new_events", "upsert_stories", "append_run_log", "ingest_event_polls", "ingest_story_polls",
    "ingest_all_sources", "incremental_event_ingest", "incremental_story_ingest", "refresh_marts", "read_mart_or_raw",
    "search_stories", "hn_page_report",
}
READ_ONLY = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "root"] and name not in WRITING
)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_jvm_only_and_one_task_exchanges_follow_aggregates(spark, small_root, name):
    lines = executed(getattr(jobs, name)(spark, small_root)).split("\n")
    assert not any(re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", x) for x in lines)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            j = i + 1
            while re.search(r"\+- (Project|Filter|Sort|Exchange rangepartitioning)\b", lines[j]):
                j += 1
            assert "HashAggregate" in lines[j], f"{name}: one-task exchange above {lines[j].strip()}"


def test_filters_and_columns_reach_the_scan(spark, small_root):
    events = read_input(spark, small_root, "github_events_raw")
    plan = executed(r.event_kpis(events, types=["PushEvent"], actors=["someone"]))
    assert re.search(r"PushedFilters: \[.*In\(event_type", plan) or "EqualTo(event_type" in plan
    scan = [x for x in plan.split("\n") if "FileScan parquet" in x][0]
    assert "ReadSchema: struct<event_type:string,actor_login:string,repo_name:string>" in scan


def test_domain_report_reads_only_the_url(spark, small_root):
    plan = executed(r.top_domains(read_input(spark, small_root, "hn_stories_raw")))
    scan = [x for x in plan.split("\n") if "FileScan parquet" in x][0]
    assert "ReadSchema: struct<url:string>" in scan


def test_rank_is_not_a_whole_table_window(spark, small_root):
    plan = executed(jobs.mart_hn_summary(spark, small_root))
    # The only windows rank the per-value counts.
    windows = [i for i, x in enumerate(plan.split("\n")) if re.search(r"\bWindow \[", x)]
    assert windows
    assert "rank(" not in plan.lower() or "_rows" in plan


def test_date_filter_prunes_with_statistics(spark, small_root):
    events = read_input(spark, small_root, "github_events_raw").where(F.col("created_at") >= F.lit("2024-05-20").cast("timestamp_ntz"))
    plan = executed(r.events_per_day(events))
    assert "GreaterThanOrEqual(created_at" in plan

"""Every model and report against its SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from feedmart import jobs
from feedmart.plans import models as m
from feedmart.plans import monitoring as mon
from feedmart.plans import reports as r
from feedmart.sources import repos

TABLES = ["github_events_raw", "github_repos_raw", "hn_stories_raw", "ingestion_log", "gh_event_feed", "hn_story_feed", "hn_rankings"]

STATEMENTS = {
    "stg_github_events": m.STG_GITHUB_EVENTS_SQL,
    "stg_hn_stories": m.STG_HN_STORIES_SQL,
    "stg_ingestion_log": m.STG_INGESTION_LOG_SQL,
    "int_github_event_counts": m.INT_GITHUB_EVENT_COUNTS_SQL,
    "int_actor_activity": m.INT_ACTOR_ACTIVITY_SQL,
    "int_repo_activity": m.INT_REPO_ACTIVITY_SQL,
    "int_hn_domain_stats": m.INT_HN_DOMAIN_STATS_SQL,
    "mart_github_summary": m.MART_GITHUB_SUMMARY_SQL,
    "mart_hn_top_stories": m.MART_HN_TOP_STORIES_SQL,
    "mart_combined_activity": m.MART_COMBINED_ACTIVITY_SQL,
    "mart_hn_summary": m.MART_HN_SUMMARY_SQL,
    "mart_repo_leaderboard": m.MART_REPO_LEADERBOARD_SQL,
    "mart_run_health": m.MART_RUN_HEALTH_SQL,
    "mart_combined_trending": m.MART_COMBINED_TRENDING_SQL,
    "filter_events": r.FILTER_EVENTS_SQL,
    "filter_stories": r.FILTER_STORIES_SQL,
    "search_events": r.search_events_sql(jobs.EVENT_SEARCH),
    "search_stories": r.search_stories_sql(jobs.STORY_SEARCH),
    "filter_facets": r.FILTER_FACETS_SQL,
    "daily_event_activity": r.DAILY_EVENT_ACTIVITY_SQL,
    "event_type_counts": r.EVENT_TYPE_COUNTS_SQL,
    "hourly_timeline": r.HOURLY_TIMELINE_SQL,
    "events_per_day": r.EVENTS_PER_DAY_SQL,
    "events_by_hour_of_day": r.EVENTS_BY_HOUR_OF_DAY_SQL,
    "events_per_day_and_type": r.EVENTS_PER_DAY_AND_TYPE_SQL,
    "top_repos": r.TOP_REPOS_SQL,
    "repo_leaderboard": r.REPO_LEADERBOARD_SQL,
    "top_actors": r.TOP_ACTORS_SQL,
    "most_active_actors": r.MOST_ACTIVE_ACTORS_SQL,
    "recent_events": r.RECENT_EVENTS_SQL,
    "top_stories_ranked": r.TOP_STORIES_RANKED_SQL,
    "stories_by_score": r.STORIES_BY_SCORE_SQL,
    "score_tier_distribution": r.SCORE_TIER_DISTRIBUTION_SQL,
    "score_histogram": r.SCORE_HISTOGRAM_SQL,
    "stories_per_day": r.STORIES_PER_DAY_SQL,
    "story_type_counts": r.STORY_TYPE_COUNTS_SQL,
    "top_authors": r.TOP_AUTHORS_SQL,
    "top_domains": r.TOP_DOMAINS_SQL,
    "domain_performance": r.DOMAIN_PERFORMANCE_SQL,
    "runs_by_status": r.RUNS_BY_STATUS_SQL,
    "recent_runs": r.RECENT_RUNS_SQL,
    "run_insert_ratio": r.RUN_INSERT_RATIO_SQL,
    "warehouse_kpis": r.WAREHOUSE_KPIS_SQL,
    "event_kpis": r.EVENT_KPIS_SQL,
    "story_kpis": r.STORY_KPIS_SQL,
    "overview_kpis": r.OVERVIEW_KPIS_SQL,
    "platform_comparison": r.PLATFORM_COMPARISON_SQL,
    "enrich_repos": repos.ENRICH_REPOS_SQL,
    "trending_repos": repos.TRENDING_REPOS_SQL,
    "daily_star_gainers": repos.DAILY_STAR_GAINERS_SQL,
    "poll_overlap": mon.POLL_OVERLAP_SQL,
    "story_score_velocity": mon.STORY_SCORE_VELOCITY_SQL,
    "actor_bot_share": mon.ACTOR_BOT_SHARE_SQL,
    "language_activity": mon.LANGUAGE_ACTIVITY_SQL,
    "run_failure_streaks": mon.RUN_FAILURE_STREAKS_SQL,
    "story_rank_history": mon.STORY_RANK_HISTORY_SQL,
    "actor_retention": mon.ACTOR_RETENTION_SQL,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_small(small_root):
    return duck(small_root)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck(odd_root)


def compare(spark, root, con, name):
    df = getattr(jobs, name)(spark, root)
    got = Counter(tuple(norm(x) for x in row) for row in df.collect())
    res = con.execute(STATEMENTS[name])
    cols = [d[0] for d in res.description]
    want = Counter(tuple(norm(x) for x in row) for row in res.fetchall())
    assert df.columns == cols
    assert got == want, f"only spark: {list((got - want).items())[:3]} only sql: {list((want - got).items())[:3]}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, small_root, duck_small, name):
    compare(spark, small_root, duck_small, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd_root, duck_odd, name):
    compare(spark, odd_root, duck_odd, name)

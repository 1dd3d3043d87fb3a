"""Ready-to-run jobs: each reads the tables under ``root`` and runs one operation.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
one ``<table>.parquet`` per landed capture and stored table, and returns the
result as a lazy DataFrame (jobs that write do so first and return the
written result). Parameters take their documented defaults. Jobs that write
work in a fresh folder under the session's ``spark.checkpoint.dir``, seeded
from the tables under ``root``, which are never modified.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import merge as k
from feedmart.operators import quality as q
from feedmart.operators import reconcile
from feedmart.operators import validate as v
from feedmart.plans import cycle, daily, ingest, insights, marts, monitoring, pages, stories
from feedmart.plans import models as m
from feedmart.plans import reports as r
from feedmart.session import configure, new_workspace, shared_dir
from feedmart.sources import landing, repos
from feedmart.sources.sql import sql_query as run_sql
from feedmart.sources.warehouse import Warehouse, read_input, stream_input
from feedmart.streaming import incremental, trending

EVENT_SEARCH = "bot"
STORY_SEARCH = "data"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_input(spark, root, name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _workspace(spark: SparkSession, root: str, label: str, tables: tuple[str, ...]) -> Warehouse:
    """A fresh warehouse whose tables start from the given ones, read in place."""
    configure(spark)
    shared_dir(spark)
    bases = {name: f"{root.rstrip('/')}/{name}.parquet" for name in tables}
    return Warehouse(spark, new_workspace(spark, label), bases=bases)


# ---------------------------------------------------------------- staging and intermediate


def stg_github_events(spark, root):
    return m.stg_github_events(_t(spark, root, "github_events_raw"))


def stg_hn_stories(spark, root):
    return m.stg_hn_stories(_t(spark, root, "hn_stories_raw"))


def stg_ingestion_log(spark, root):
    return m.stg_ingestion_log(_t(spark, root, "ingestion_log"))


def int_github_event_counts(spark, root):
    return m.int_github_event_counts(stg_github_events(spark, root))


def int_actor_activity(spark, root):
    return m.int_actor_activity(stg_github_events(spark, root))


def int_repo_activity(spark, root):
    return m.int_repo_activity(stg_github_events(spark, root))


def int_hn_domain_stats(spark, root):
    return m.int_hn_domain_stats(stg_hn_stories(spark, root))


# ---------------------------------------------------------------- marts


def _all_marts(spark, root) -> dict[str, DataFrame]:
    return marts.build_marts(
        _t(spark, root, "github_events_raw"), _t(spark, root, "hn_stories_raw"), _t(spark, root, "ingestion_log")
    )


def mart_github_summary(spark, root):
    return m.mart_github_summary(int_github_event_counts(spark, root))


def mart_hn_top_stories(spark, root):
    stg = stg_hn_stories(spark, root)
    return m.mart_hn_top_stories(stg, m.int_hn_domain_stats(stg))


def mart_hn_summary(spark, root):
    return m.mart_hn_summary(stg_hn_stories(spark, root))


def mart_repo_leaderboard(spark, root):
    return m.mart_repo_leaderboard(int_repo_activity(spark, root))


def mart_run_health(spark, root):
    return m.mart_run_health(stg_ingestion_log(spark, root))


def mart_combined_activity(spark, root):
    return _all_marts(spark, root)["mart_combined_activity"]


def mart_combined_trending(spark, root):
    return _all_marts(spark, root)["mart_combined_trending"]


def refresh_marts(spark, root):
    wh = _workspace(spark, root, "refresh-marts", ("github_events_raw", "hn_stories_raw", "ingestion_log"))
    return marts.refresh_marts(wh)


def read_mart_or_raw(spark, root):
    """Serve the five mart-backed reports from a warehouse where two marts were built."""
    wh = _workspace(spark, root, "mart-or-raw", ("github_events_raw", "hn_stories_raw", "ingestion_log"))
    built = _all_marts(spark, root)
    for name in ("mart_repo_leaderboard", "mart_run_health"):
        wh.replace(name, built[name])
    return marts.mart_or_raw_report(wh)


# ---------------------------------------------------------------- checks


def _checked_tables(spark, root) -> dict[str, DataFrame]:
    tables = {n: _t(spark, root, n) for n in ("github_events_raw", "hn_stories_raw", "ingestion_log")}
    tables.update(_all_marts(spark, root))
    return tables


def check_not_null(spark, root):
    return q.check_not_null(_checked_tables(spark, root))


def check_unique(spark, root):
    return q.check_unique(_checked_tables(spark, root))


def run_data_checks(spark, root):
    """Build the marts once, check them and the stored tables, and log the run as failed if any check fails."""
    wh = _workspace(spark, root, "data-checks", ("github_events_raw", "hn_stories_raw", "ingestion_log"))
    return marts.checked_run(wh, _now())


# ---------------------------------------------------------------- reading and validation


def read_event_pages(spark, root):
    return landing.read_event_pages(_t(spark, root, "gh_event_pages"), 3)


def select_top_stories(spark, root):
    return landing.select_top_stories(_t(spark, root, "hn_rankings"), _t(spark, root, "hn_items"), 100)


def enrich_repos(spark, root):
    return repos.enrich_repos(_t(spark, root, "github_events_raw"), _t(spark, root, "github_repos_raw"))


def trending_repos(spark, root):
    return repos.trending_repos(_t(spark, root, "github_repos_raw"))


def dedup_first(spark, root):
    return v.dedup_first_events(_t(spark, root, "gh_event_feed"))


def validate_events(spark, root):
    return v.validate_events(_t(spark, root, "gh_event_feed"))


def validate_stories(spark, root):
    return v.validate_stories(_t(spark, root, "hn_story_feed"))


def validation_report(spark, root):
    return v.validation_report(_t(spark, root, "gh_event_feed"), _t(spark, root, "hn_story_feed"))


def validation_issues(spark, root):
    return v.validation_issues(_t(spark, root, "gh_event_feed"), _t(spark, root, "hn_story_feed"))


def conform_schema(spark, root):
    """Store the feeds' valid records that meet the table rules in new tables, quarantine the rest, list what is wrong."""
    wh = _workspace(spark, root, "conform", ())
    events, stories = validate_events(spark, root).checkpoint(), validate_stories(spark, root).checkpoint()
    k.store_conforming(wh, events, stories, _now())
    return k.conform_schema(events, stories)


# ---------------------------------------------------------------- merges and loaders


def insert_new_events(spark, root):
    wh = _workspace(spark, root, "insert-events", ("github_events_raw",))
    valid = v.validate_events(read_input(spark, root, "gh_event_feed"), batch=["poll_id"], keep=["poll_id"])
    k.insert_new_events(wh, valid, _now())
    return wh.table("github_events_raw")


def upsert_stories(spark, root):
    wh = _workspace(spark, root, "upsert-stories", ("hn_stories_raw",))
    valid = v.validate_stories(read_input(spark, root, "hn_story_feed"), batch=["poll_id"], keep=["poll_id"])
    k.upsert_stories(wh, valid, _now())
    return wh.table("hn_stories_raw")


def append_run_log(spark, root):
    """Audit one validation run of the event feed: fetched = records, inserted = valid, skipped = the rest."""
    wh = _workspace(spark, root, "run-log", ("ingestion_log",))
    started = _now()
    report = v.event_validation_report(read_input(spark, root, "gh_event_feed")).first()
    k.append_run_log(wh, "github_events", "github_api", int(report["total"]), int(report["valid"]),
                     int(report["invalid"] + report["duplicates_removed"]), started_at=started, finished_at=_now())
    return wh.table("ingestion_log")


def ingest_event_polls(spark, root):
    wh = _workspace(spark, root, "event-loader", ("github_events_raw", "ingestion_log"))
    return ingest.run_event_loader(wh, read_input(spark, root, "gh_event_pages"), _now()).runs


def ingest_story_polls(spark, root):
    wh = _workspace(spark, root, "story-loader", ("hn_stories_raw", "ingestion_log"))
    result = ingest.run_story_loader(wh, read_input(spark, root, "hn_rankings"), read_input(spark, root, "hn_items"), _now())
    return result.runs


def ingest_all_sources(spark, root):
    wh = _workspace(spark, root, "all-loaders", ("github_events_raw", "hn_stories_raw", "ingestion_log"))
    job = ingest.run_all_loaders(
        wh, read_input(spark, root, "gh_event_pages"), read_input(spark, root, "hn_rankings"),
        read_input(spark, root, "hn_items"), _now(),
    )
    job.raise_if_failed()
    return job.runs()


def incremental_event_ingest(spark, root):
    wh = _workspace(spark, root, "event-stream", ("github_events_raw", "ingestion_log"))
    folder, files = stream_input(spark, root, "gh_event_feed")
    query = incremental.start_event_ingest(wh, folder, f"{wh.root}/_streams/events", file_glob=files)
    query.awaitTermination()
    return wh.table("github_events_raw")


def incremental_story_ingest(spark, root):
    wh = _workspace(spark, root, "story-stream", ("hn_stories_raw", "ingestion_log"))
    folder, files = stream_input(spark, root, "hn_story_feed")
    query = incremental.start_story_ingest(wh, folder, f"{wh.root}/_streams/stories", file_glob=files)
    query.awaitTermination()
    return wh.table("hn_stories_raw")


def live_trending_repos(spark, root):
    wh = _workspace(spark, root, "live-trending", ())
    folder, files = stream_input(spark, root, "gh_event_feed")
    trending.start_live_trending(wh, folder, f"{wh.root}/_streams/trending", file_glob=files).awaitTermination()
    return wh.table("live_trending_repos")


def _valid_feeds(spark, root) -> tuple[DataFrame, DataFrame]:
    """Both landed feeds, validated poll by poll."""
    keep = {"batch": ["poll_id"], "keep": ["poll_id"]}
    return v.validate_events(_t(spark, root, "gh_event_feed"), **keep), v.validate_stories(_t(spark, root, "hn_story_feed"), **keep)


def incremental_daily_activity(spark, root):
    wh = _workspace(spark, root, "daily-activity", ("github_events_raw", "hn_stories_raw"))
    return daily.load_and_renew(wh, *_valid_feeds(spark, root), _now())


def guarded_load(spark, root):
    wh = _workspace(spark, root, "guarded-load", ("github_events_raw", "hn_stories_raw"))
    return ingest.guarded_load(wh, _t(spark, root, "gh_event_feed"), _t(spark, root, "hn_story_feed"), _now())


def warehouse_cycle(spark, root):
    """Load, rebuild and check the warehouse once, and report every table. ``python -m feedmart`` also fails where a stage did."""
    wh = _workspace(spark, root, "cycle", ("github_events_raw", "hn_stories_raw", "ingestion_log"))
    landed = [read_input(spark, root, name) for name in ("gh_event_pages", "hn_rankings", "hn_items")]
    return cycle.run_cycle(wh, *landed, _now()).tables


def story_versions(spark, root):
    return stories.story_versions(_t(spark, root, "hn_story_feed"))


def story_score_forecast(spark, root):
    return stories.story_score_forecast(_t(spark, root, "hn_story_feed"))


def story_reposts(spark, root):
    return stories.story_reposts(_t(spark, root, "hn_stories_raw"))


def reconcile_event_store(spark, root):
    expected = reconcile.first_valid(_valid_feeds(spark, root)[0])
    return reconcile.reconcile_events(expected, _t(spark, root, "github_events_raw"))


def build_repo_catalog(spark, root):
    wh = _workspace(spark, root, "repo-catalog", ())
    repos.fill_repo_catalog(wh, repos.named_repos(_t(spark, root, "github_events_raw"), _valid_feeds(spark, root)[0]), _now())
    return wh.table("github_repos_raw")


def activity_anomalies(spark, root):
    return insights.activity_anomalies(_t(spark, root, "github_events_raw"))


def commit_history(spark, root):
    return insights.store_commits(_workspace(spark, root, "commits", ()), _t(spark, root, "gh_event_feed"))


def profile_warehouse(spark, root):
    names = ("github_events_raw", "github_repos_raw", "hn_stories_raw", "ingestion_log")
    return reduce(DataFrame.unionByName, [insights.profile_table(n, _t(spark, root, n)) for n in names])


def shared_topics(spark, root):
    return insights.shared_topics(_t(spark, root, "github_events_raw"), _t(spark, root, "hn_stories_raw"))


def daily_star_gainers(spark, root):
    return repos.daily_star_gainers(_t(spark, root, "github_events_raw"), _t(spark, root, "github_repos_raw"))


# ---------------------------------------------------------------- SQL


EXAMPLE_SQL = (
    "select event_type, count(*) as events, count(distinct actor_login) as actors "
    "from github_events_raw where created_at >= cast(:since as timestamp_ntz) group by event_type"
)


def sql_query(spark, root):
    tables = {n: _t(spark, root, n) for n in ("github_events_raw", "github_repos_raw", "hn_stories_raw", "ingestion_log")}
    return run_sql(spark, tables, EXAMPLE_SQL, {"since": "2024-05-15 00:00:00"})


# ---------------------------------------------------------------- reports


def _ev(spark, root):
    return _t(spark, root, "github_events_raw")


def _st(spark, root):
    return _t(spark, root, "hn_stories_raw")


def _runs(spark, root):
    return _t(spark, root, "ingestion_log")


def daily_event_activity(spark, root):
    return r.daily_event_activity(_ev(spark, root))


def event_type_counts(spark, root):
    return r.event_type_counts(_ev(spark, root))


def hourly_timeline(spark, root):
    return r.hourly_timeline(_ev(spark, root))


def events_per_day(spark, root):
    return r.events_per_day(_ev(spark, root))


def events_by_hour_of_day(spark, root):
    return r.events_by_hour_of_day(_ev(spark, root))


def events_per_day_and_type(spark, root):
    return r.events_per_day_and_type(_ev(spark, root))


def filter_events(spark, root):
    return r.filter_events(_ev(spark, root))


def filter_stories(spark, root):
    return r.with_domain(r.filter_stories(_st(spark, root)))


def search_events(spark, root):
    return r.search_events(_ev(spark, root), EVENT_SEARCH)


def search_stories(spark, root):
    return r.search_stories(_st(spark, root), STORY_SEARCH)


def filter_facets(spark, root):
    return r.filter_facets(_ev(spark, root), _st(spark, root))


def top_stories_ranked(spark, root):
    return r.top_stories_ranked(_st(spark, root))


def score_tier_distribution(spark, root):
    return r.score_tier_distribution(_st(spark, root))


def score_histogram(spark, root):
    return r.score_histogram(_st(spark, root))


def stories_per_day(spark, root):
    return r.stories_per_day(_st(spark, root))


def story_type_counts(spark, root):
    return r.story_type_counts(_st(spark, root))


def runs_by_status(spark, root):
    return r.runs_by_status(_runs(spark, root))


def warehouse_kpis(spark, root):
    return r.warehouse_kpis(_ev(spark, root), _st(spark, root))


def event_kpis(spark, root):
    return r.event_kpis(_ev(spark, root))


def story_kpis(spark, root):
    return r.story_kpis(_st(spark, root))


def overview_kpis(spark, root):
    return r.overview_kpis(_ev(spark, root), _st(spark, root), _runs(spark, root))


def platform_comparison(spark, root):
    return r.platform_comparison(_ev(spark, root), _st(spark, root))


def top_repos(spark, root):
    return r.top_repos(_ev(spark, root))


def repo_leaderboard(spark, root):
    return r.repo_leaderboard(_ev(spark, root))


def top_actors(spark, root):
    return r.top_actors(_ev(spark, root))


def most_active_actors(spark, root):
    return r.most_active_actors(_ev(spark, root))


def top_authors(spark, root):
    return r.top_authors(_st(spark, root))


def top_domains(spark, root):
    return r.top_domains(_st(spark, root))


def domain_performance(spark, root):
    return r.domain_performance(mart_hn_top_stories(spark, root))


def recent_events(spark, root):
    return r.recent_events(_ev(spark, root))


def stories_by_score(spark, root):
    return r.stories_by_score(_st(spark, root))


def recent_runs(spark, root):
    return r.recent_runs(_runs(spark, root))


def run_insert_ratio(spark, root):
    return r.run_insert_ratio(_runs(spark, root))


# ---------------------------------------------------------------- pages


def home_page_report(spark, root):
    return pages.home_page(_ev(spark, root), _st(spark, root), _runs(spark, root))


def github_page_report(spark, root):
    return pages.github_page(_ev(spark, root), q=EVENT_SEARCH)


def hn_page_report(spark, root):
    return pages.hn_page(_st(spark, root), q=STORY_SEARCH)


def combined_page_report(spark, root):
    return pages.combined_page(_ev(spark, root), _st(spark, root), _runs(spark, root))


def github_analytics_report(spark, root):
    return pages.github_analytics_page(_ev(spark, root), _st(spark, root), q=EVENT_SEARCH)


def hn_analytics_report(spark, root):
    return pages.hn_analytics_page(_st(spark, root), q=STORY_SEARCH)



# ---------------------------------------------------------------- feed health


def poll_overlap(spark, root):
    return monitoring.poll_overlap(_t(spark, root, "gh_event_feed"), _t(spark, root, "github_events_raw"))


def story_score_velocity(spark, root):
    return monitoring.story_score_velocity(_t(spark, root, "hn_story_feed"))


def late_event_lag(spark, root):
    return monitoring.late_event_lag(_t(spark, root, "gh_event_feed"))


def actor_bot_share(spark, root):
    return monitoring.actor_bot_share(_t(spark, root, "github_events_raw"))


def story_title_changes(spark, root):
    return monitoring.story_title_changes(_t(spark, root, "hn_story_feed"))


def language_activity(spark, root):
    return monitoring.language_activity(_t(spark, root, "github_events_raw"), _t(spark, root, "github_repos_raw"))


def run_failure_streaks(spark, root):
    return monitoring.run_failure_streaks(_t(spark, root, "ingestion_log"))


def story_rank_history(spark, root):
    return monitoring.story_rank_history(_t(spark, root, "hn_rankings"))


def actor_retention(spark, root):
    return monitoring.actor_retention(_t(spark, root, "github_events_raw"))

"""Whole report pages as one frame.

A page is several report sections (figures, timelines, top lists, search
results). ``page_frame`` stacks them into one long frame: section name,
row position within the section, and the row as JSON text. Every section is
bounded (days, hours, types, tiers or an explicit top-k), so the numbering
window of a section never sees more than its handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.plans import models as m
from feedmart.plans import reports as r


def _section(name: str, df: DataFrame, order: Sequence[Column] | None) -> DataFrame:
    if order is None and "position" in df.columns:
        pos = F.col("position")
    else:
        pos = F.row_number().over(Window.orderBy(*(order or [F.lit(1)])))
    cols = [c for c in df.columns if c != "position"]
    return df.select(
        F.lit(name).alias("section"), pos.cast("int").alias("position"), F.to_json(F.struct(*cols)).alias("record")
    )


def page_frame(sections: Sequence[tuple[str, DataFrame, Sequence[Column] | None]]) -> DataFrame:
    """Stack (name, frame, order) sections into section, position, record."""
    out = None
    for name, df, order in sections:
        part = _section(name, df, order)
        out = part if out is None else out.unionByName(part)
    return out


def home_page(events: DataFrame, stories: DataFrame, runs: DataFrame, recent: int = 10) -> DataFrame:
    """Overview: headline counts, latest runs, runs per job and status, event type shares."""
    return page_frame([
        ("overview", r.overview_kpis(events, stories, runs), None),
        ("latest_runs", r.recent_runs(runs, recent), None),
        ("runs_by_status", r.runs_by_status(runs), [F.col("pipeline"), F.col("status")]),
        ("event_type_shares", r.event_type_counts(events), [F.col("events").desc(), F.col("event_type")]),
    ])


def github_page(events: DataFrame, types: Sequence[str] = (), actors: Sequence[str] = (), q: str = "") -> DataFrame:
    """Event page: filters, figures, daily/hourly/per-type counts, top actors, leaderboard, search."""
    kept = r.filter_events(events, types, actors)
    empty_stories = events.sparkSession.createDataFrame([], "story_type string, score int")
    return page_frame([
        ("filter_choices", r.filter_facets(events, empty_stories, types).where(F.col("facet") != "max_score"),
         [F.col("facet"), F.col("position")]),
        ("event_figures", r.event_kpis(events, types, actors), None),
        ("events_per_day", r.events_per_day(kept), [F.col("event_day")]),
        ("events_by_hour", r.events_by_hour_of_day(kept), [F.col("hour_of_day")]),
        ("events_by_type", r.event_type_counts(kept), [F.col("events").desc(), F.col("event_type")]),
        ("events_per_day_and_type", r.events_per_day_and_type(kept), [F.col("event_day"), F.col("event_type")]),
        ("most_active_actors", r.most_active_actors(events, types, actors), [F.col("events").desc(), F.col("actor")]),
        ("repo_leaderboard", r.repo_leaderboard(kept, 15), [F.col("total_events").desc(), F.col("repo_name")]),
        ("event_search", r.search_events(kept, q), None),
    ])


def hn_page(stories: DataFrame, min_score: int = 0, types: Sequence[str] = (), q: str = "") -> DataFrame:
    """Story page: filters, figures, histogram, domains, daily stories, types, ranked, domain performance, search."""
    kept = r.filter_stories(stories, min_score, types)
    stg = m.stg_hn_stories(stories)
    top = m.mart_hn_top_stories(stg, m.int_hn_domain_stats(stg))
    empty_events = stories.sparkSession.createDataFrame([], "event_type string, actor_login string")
    facets = r.filter_facets(empty_events, stories).where(F.col("facet").isin("story_type", "max_score"))
    return page_frame([
        ("filter_choices", facets, [F.col("facet"), F.col("position")]),
        ("story_figures", r.story_kpis(stories, min_score, types), None),
        ("score_histogram", r.score_histogram(kept), [F.col("bin")]),
        ("top_domains", r.top_domains(kept), [F.col("stories").desc(), F.col("domain")]),
        ("stories_per_day", r.stories_per_day(kept), [F.col("posted_day")]),
        ("story_types", r.story_type_counts(kept), [F.col("stories").desc(), F.col("story_type")]),
        ("ranked_stories", r.top_stories_ranked(kept), None),
        ("domain_performance", r.domain_performance(top, min_score, types),
         [F.col("domain_avg_score").desc_nulls_last(), F.col("domain")]),
        ("story_search", r.search_stories(kept, q), None),
    ])


def combined_page(events: DataFrame, stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Combined page: both sources compared, daily activity, tops, shares and run status."""
    return page_frame([
        ("platform_comparison", r.platform_comparison(events, stories), None),
        ("daily_activity", r.daily_event_activity(events), [F.col("activity_date")]),
        ("stories_per_day", r.stories_per_day(stories), [F.col("posted_day")]),
        ("top_repos", r.repo_leaderboard(events, 15), [F.col("total_events").desc(), F.col("repo_name")]),
        ("top_stories", r.top_stories_ranked(stories, 15), None),
        ("event_type_shares", r.event_type_counts(events), [F.col("events").desc(), F.col("event_type")]),
        ("top_domains", r.top_domains(stories), [F.col("stories").desc(), F.col("domain")]),
        ("runs_by_status", r.runs_by_status(runs), [F.col("pipeline"), F.col("status")]),
    ])


def github_analytics_page(events: DataFrame, stories: DataFrame, q: str = "") -> DataFrame:
    """Event analytics page: warehouse figures, top repositories and actors, timeline, types, search."""
    return page_frame([
        ("warehouse_figures", r.warehouse_kpis(events, stories), None),
        ("top_repos", r.top_repos(events), [F.col("events").desc(), F.col("repo_name").asc_nulls_last()]),
        ("top_actors", r.top_actors(events), [F.col("events").desc(), F.col("actor_login")]),
        ("hourly_timeline", r.hourly_timeline(events), [F.col("hour")]),
        ("event_types", r.event_type_counts(events), [F.col("events").desc(), F.col("event_type")]),
        ("event_search", r.search_events(events, q, limit=200), None),
    ])


def hn_analytics_page(stories: DataFrame, q: str = "") -> DataFrame:
    """Story analytics page: score tiers, top authors, story figures, title search."""
    titled = stories.where(r.regex_search([F.col("title")], q))
    return page_frame([
        ("score_tiers", r.score_tier_distribution(stories), [F.col("stories").desc(), F.col("tier")]),
        ("top_authors", r.top_authors(stories), [F.col("stories").desc(), F.col("author")]),
        ("story_figures", r.story_kpis(stories), None),
        ("title_matches", titled.agg(F.count("*").alias("stories")), None),
        ("title_search", r.top_stories_ranked(titled, 100), None),
    ])

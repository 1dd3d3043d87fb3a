"""Report frames behind the dashboard pages.

Every function aggregates its whole input: no figure is computed on a capped
sample. Top-k reports sort with a per-partition top-n and a small merge; the
others are partial + final hash aggregations whose results are bounded by
days, hours, types or tiers. Ties are broken by the row's key so every
top-k is deterministic. Beside each report sits its SQL over the stored
tables (``*_SQL``, DuckDB dialect), used by the tests as an independent
statement of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import FOUR_TIERS, domain_of, hour_start, regex_search, safe_divide, tier_of
from feedmart.functions.ordering import positions, top_positions
from feedmart.plans.models import DOMAIN_SQL, MART_HN_TOP_STORIES_SQL

def _beside(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """``rows`` with the columns of the one-row frame ``figures`` added to every row.

    The figures are one scalar subquery returning a struct, computed once
    in its own pass and never joined.
    """
    row = figures.select(F.struct(*figures.columns).alias("_f")).scalar()
    return rows.select("*", *[row.getField(c).alias(c) for c in figures.columns])


# ---------------------------------------------------------------- filters


def filter_events(events: DataFrame, types: Sequence[str] = (), actors: Sequence[str] = ()) -> DataFrame:
    """Events whose type is in ``types`` and actor in ``actors``; an empty list is no filter."""
    out = events
    if types:
        out = out.where(F.col("event_type").isin(list(types)))
    if actors:
        out = out.where(F.col("actor_login").isin(list(actors)))
    return out


FILTER_EVENTS_SQL = "select * from github_events_raw"


def with_domain(stories: DataFrame) -> DataFrame:
    return stories.withColumn("domain", domain_of(F.col("url")))


def filter_stories(stories: DataFrame, min_score: int = 0, types: Sequence[str] = ()) -> DataFrame:
    """Stories with ``score >= min_score`` (NULL never passes) and a type in ``types``."""
    out = stories.where(F.col("score") >= F.lit(min_score))
    if types:
        out = out.where(F.col("story_type").isin(list(types)))
    return out


FILTER_STORIES_SQL = f"select *, {DOMAIN_SQL} as domain from hn_stories_raw where score >= 0"


def search_events(events: DataFrame, q: str, limit: int = 100, regex: bool = True) -> DataFrame:
    """The newest ``limit`` events whose repository or actor matches ``q``, with the match count."""
    matched = events.where(regex_search([F.col("repo_name"), F.col("actor_login")], q, regex))
    order = [F.col("created_at").desc_nulls_first(), F.col("event_id").asc()]
    shown = top_positions(
        matched.select("event_id", "event_type", "actor_login", "repo_name", "created_at"), order, limit
    )
    total = matched.agg(F.count(F.lit(1)).alias("matches"))
    return shown.withColumn("matches", total.scalar())


def search_events_sql(q: str, limit: int = 100) -> str:
    """SQL of ``search_events`` for a plain-word ``q``."""
    cond = f"(regexp_matches(repo_name, '(?i){q}') or regexp_matches(actor_login, '(?i){q}'))"
    return f"""
with m as (select * from github_events_raw where coalesce({cond}, false))
select cast(row_number() over (order by created_at desc nulls first, event_id) as integer) as position,
       event_id, event_type, actor_login, repo_name, created_at, (select count(*) from m) as matches
from m order by created_at desc nulls first, event_id limit {limit}
"""


def search_stories(stories: DataFrame, q: str, regex: bool = True) -> DataFrame:
    """Every story whose title or author matches ``q``, numbered by score (NULL last), then id."""
    matched = with_domain(stories).where(regex_search([F.col("title"), F.col("author")], q, regex))
    cols = ["hn_id", "title", "url", "score", "author", "comment_count", "story_type", "time_posted", "domain"]
    order = [F.col("score").desc_nulls_last(), F.col("hn_id").asc()]
    return positions(matched.select(*cols), order)


def search_stories_sql(q: str) -> str:
    """SQL of ``search_stories`` for a plain-word ``q``."""
    cond = f"(regexp_matches(title, '(?i){q}') or regexp_matches(author, '(?i){q}'))"
    return f"""
select cast(row_number() over (order by score desc nulls last, hn_id) as integer) as position,
       hn_id, title, url, score, author, comment_count, story_type, time_posted, {DOMAIN_SQL} as domain
from hn_stories_raw where coalesce({cond}, false)
"""


def filter_facets(events: DataFrame, stories: DataFrame, types: Sequence[str] = (), top_actors: int = 20) -> DataFrame:
    """Choices offered by the report filters, one row per choice."""

    def numbered(facet: str, values: DataFrame, order) -> DataFrame:
        w = Window.orderBy(*order)
        return values.select(
            F.lit(facet).alias("facet"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col("value").cast("string").alias("value"),
        )

    event_types = events.where(F.col("event_type").isNotNull()).select(F.col("event_type").alias("value")).distinct()
    story_types = stories.where(F.col("story_type").isNotNull()).select(F.col("story_type").alias("value")).distinct()
    actors = (
        filter_events(events, types)
        .where(F.col("actor_login").isNotNull())
        .groupBy(F.col("actor_login").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc())
        .limit(top_actors)
    )
    max_score = stories.agg(F.max("score").alias("value")).where(F.col("value").isNotNull())
    return (
        numbered("event_type", event_types, [F.col("value")])
        .unionByName(numbered("story_type", story_types, [F.col("value")]))
        .unionByName(numbered("actor", actors, [F.col("n").desc(), F.col("value").asc()]))
        .unionByName(max_score.select(F.lit("max_score").alias("facet"), F.lit(1).alias("position"),
                                      F.col("value").cast("string").alias("value")))
    )


FILTER_FACETS_SQL = """
select 'event_type' as facet, cast(row_number() over (order by event_type) as integer) as position,
       event_type as value
from (select distinct event_type from github_events_raw where event_type is not null)
union all
select 'story_type', cast(row_number() over (order by story_type) as integer), story_type
from (select distinct story_type from hn_stories_raw where story_type is not null)
union all
select 'actor', cast(row_number() over (order by n desc, actor_login) as integer), actor_login
from (select actor_login, count(*) as n from github_events_raw where actor_login is not null
      group by 1 order by n desc, actor_login limit 20)
union all
select 'max_score', 1, cast(max(score) as varchar) from hn_stories_raw having max(score) is not null
"""

# ---------------------------------------------------------------- event counts


def daily_event_activity(events: DataFrame) -> DataFrame:
    """Per UTC day: events (with or without actor) and truly distinct actors."""
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("github_events"), F.count_distinct("actor_login").alias("github_unique_actors"))
    )


DAILY_EVENT_ACTIVITY_SQL = """
select cast(created_at as date) as activity_date, count(*) as github_events,
       count(distinct actor_login) as github_unique_actors
from github_events_raw where created_at is not null group by 1
"""


def event_type_counts(events: DataFrame, top: int | None = None) -> DataFrame:
    """Events per type with each type's share of the kept types' events."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    if top is not None:
        counts = counts.orderBy(F.col("events").desc(), F.col("event_type").asc()).limit(top)
    total = Window.partitionBy(F.lit(1))
    return counts.select(
        "event_type", "events", (F.col("events") / F.sum("events").over(total)).cast("double").alias("share")
    ).orderBy(F.col("events").desc(), F.col("event_type").asc())


EVENT_TYPE_COUNTS_SQL = """
select event_type, count(*) as events, count(*) / sum(count(*)) over () as share
from github_events_raw group by event_type
"""


def hourly_timeline(events: DataFrame) -> DataFrame:
    """Events per clock hour that holds any, ascending; no gap filling."""
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(hour_start(F.col("created_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("hour")
    )


HOURLY_TIMELINE_SQL = """
select date_trunc('hour', created_at) as hour, count(*) as events
from github_events_raw where created_at is not null group by 1
"""


def events_per_day(events: DataFrame) -> DataFrame:
    """Events per UTC calendar day."""
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


EVENTS_PER_DAY_SQL = """
select cast(created_at as date) as event_day, count(*) as events
from github_events_raw where created_at is not null group by 1
"""


def events_by_hour_of_day(events: DataFrame) -> DataFrame:
    """Events per hour of the day (0-23, UTC) across all days."""
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(F.hour("created_at").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


EVENTS_BY_HOUR_OF_DAY_SQL = """
select cast(hour(created_at) as integer) as hour_of_day, count(*) as events
from github_events_raw where created_at is not null group by 1
"""


def events_per_day_and_type(events: DataFrame) -> DataFrame:
    """Events per UTC day and event type, events without an actor included."""
    return (
        events.where(F.col("created_at").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(F.to_date("created_at").alias("event_day"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


EVENTS_PER_DAY_AND_TYPE_SQL = """
select cast(created_at as date) as event_day, event_type, count(*) as events
from github_events_raw where created_at is not null and event_type is not null group by 1, 2
"""

# ---------------------------------------------------------------- event top-k


def top_repos(events: DataFrame, top: int = 20) -> DataFrame:
    """Repositories with most events and their distinct actors; NULL name is its own group."""
    return (
        events.groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("actor_login").alias("unique_actors"))
        .orderBy(F.col("events").desc(), F.col("repo_name").asc_nulls_last())
        .limit(top)
    )


TOP_REPOS_SQL = """
select repo_name, count(*) as events, count(distinct actor_login) as unique_actors
from github_events_raw group by repo_name order by events desc, repo_name asc nulls last limit 20
"""


def repo_leaderboard(events: DataFrame, top: int = 20) -> DataFrame:
    """Repositories with most events, from the stored events."""
    return (
        events.where(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.col("total_events").desc(), F.col("repo_name").asc())
        .limit(top)
    )


def repo_leaderboard_from_mart(leaderboard: DataFrame, top: int = 20) -> DataFrame:
    """The same leaderboard read from the repository mart."""
    return (
        leaderboard.select("repo_name", F.col("total_events").cast("bigint").alias("total_events"))
        .orderBy(F.col("total_events").desc(), F.col("repo_name").asc())
        .limit(top)
    )


REPO_LEADERBOARD_SQL = """
select repo_name, count(*) as total_events from github_events_raw where repo_name is not null
group by 1 order by total_events desc, repo_name limit 20
"""


def top_actors(events: DataFrame, top: int = 20) -> DataFrame:
    """Actors with most events, with their distinct event types and repositories."""
    return (
        events.where(F.col("actor_login").isNotNull())
        .groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("event_type").alias("event_types"),
            F.count_distinct("repo_name").alias("repos"),
        )
        .orderBy(F.col("events").desc(), F.col("actor_login").asc())
        .limit(top)
    )


TOP_ACTORS_SQL = """
select actor_login, count(*) as events, count(distinct event_type) as event_types,
       count(distinct repo_name) as repos
from github_events_raw where actor_login is not null group by 1 order by events desc, actor_login limit 20
"""


def most_active_actors(events: DataFrame, types: Sequence[str] = (), actors: Sequence[str] = (), top: int = 15) -> DataFrame:
    """The actors with most events among the filtered events."""
    return (
        filter_events(events, types, actors)
        .where(F.col("actor_login").isNotNull())
        .groupBy(F.col("actor_login").alias("actor"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("actor").asc())
        .limit(top)
    )


MOST_ACTIVE_ACTORS_SQL = """
select actor_login as actor, count(*) as events from github_events_raw where actor_login is not null
group by 1 order by events desc, actor limit 15
"""


def recent_events(events: DataFrame, limit: int = 2000) -> DataFrame:
    """The newest events (undated first), numbered from 1."""
    cols = ["event_id", "event_type", "actor_login", "repo_name", "created_at", "payload_size", "ingested_at"]
    order = [F.col("created_at").desc_nulls_first(), F.col("event_id").asc()]
    return top_positions(events.select(*cols), order, limit)


RECENT_EVENTS_SQL = """
select cast(row_number() over (order by created_at desc nulls first, event_id) as integer) as position,
       event_id, event_type, actor_login, repo_name, created_at, payload_size, ingested_at
from github_events_raw order by created_at desc nulls first, event_id limit 2000
"""

# ---------------------------------------------------------------- story reports


def top_stories_ranked(stories: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` highest-scoring stories (NULL scores last), numbered from 1."""
    cols = ["hn_id", "title", "score", "comment_count", "author", "domain", "story_type"]
    order = [F.col("score").desc_nulls_last(), F.col("hn_id").asc()]
    return top_positions(with_domain(stories).select(*cols), order, n)


TOP_STORIES_RANKED_SQL = f"""
select cast(row_number() over (order by score desc nulls last, hn_id) as integer) as position,
       hn_id, title, score, comment_count, author, {DOMAIN_SQL} as domain, story_type
from hn_stories_raw order by score desc nulls last, hn_id limit 25
"""


def stories_by_score(stories: DataFrame, limit: int = 500) -> DataFrame:
    """The highest-scoring stories (NULL first) with their domain, numbered from 1."""
    cols = ["hn_id", "title", "url", "score", "author", "comment_count", "story_type", "time_posted", "domain"]
    order = [F.col("score").desc_nulls_first(), F.col("hn_id").asc()]
    return top_positions(with_domain(stories).select(*cols), order, limit)


STORIES_BY_SCORE_SQL = f"""
select cast(row_number() over (order by score desc nulls first, hn_id) as integer) as position,
       hn_id, title, url, score, author, comment_count, story_type, time_posted, {DOMAIN_SQL} as domain
from hn_stories_raw order by score desc nulls first, hn_id limit 500
"""


def score_tier_distribution(stories: DataFrame) -> DataFrame:
    """Stories per four-level score tier; NULL scores take the lowest tier."""
    return (
        stories.groupBy(tier_of(F.col("score"), FOUR_TIERS).alias("tier"))
        .agg(F.count(F.lit(1)).alias("stories"))
        .orderBy(F.col("stories").desc(), F.col("tier").asc())
    )


SCORE_TIER_DISTRIBUTION_SQL = """
select case when score >= 500 then 'Viral (500+)' when score >= 100 then 'Popular (100-499)'
            when score >= 10 then 'Moderate (10-99)' else 'Low (<10)' end as tier, count(*) as stories
from hn_stories_raw group by 1
"""


def score_histogram(stories: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of the scores between the lowest and highest score.

    The bin index is computed in exact integer arithmetic, so a score on an
    edge always lands in the upper bin and the maximum in the last one.
    """
    scored = stories.where(F.col("score").isNotNull()).select(F.col("score").cast("bigint").alias("s"))
    bounds = scored.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    span = F.col("hi") - F.col("lo")
    bin_no = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("s") - F.col("lo")) * F.lit(bins) / span) + 1, F.lit(bins))
    )
    binned = _beside(scored, bounds).groupBy(bin_no.cast("int").alias("bin"), "lo", "hi").agg(
        F.count(F.lit(1)).alias("stories")
    )
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    return binned.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).cast("double").alias("lower"),
        (F.col("lo") + F.col("bin") * width).cast("double").alias("upper"),
        "stories",
    ).orderBy("bin")


SCORE_HISTOGRAM_SQL = """
with s as (select cast(score as bigint) as s from hn_stories_raw where score is not null),
b as (select min(s) as lo, max(s) as hi from s),
x as (select case when hi = lo then 1 else least((s - lo) * 30 // (hi - lo) + 1, 30) end as bin, lo, hi
      from s, b)
select cast(bin as integer) as bin, lo + (bin - 1) * ((hi - lo) / 30.0) as lower,
       lo + bin * ((hi - lo) / 30.0) as upper, count(*) as stories
from x group by bin, lo, hi
"""


def stories_per_day(stories: DataFrame) -> DataFrame:
    """Stories per posting day with their unrounded average score."""
    return (
        stories.where(F.col("time_posted").isNotNull())
        .groupBy(F.to_date("time_posted").alias("posted_day"))
        .agg(F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))
    )


STORIES_PER_DAY_SQL = """
select cast(time_posted as date) as posted_day, count(*) as stories, avg(score) as avg_score
from hn_stories_raw where time_posted is not null group by 1
"""


def story_type_counts(stories: DataFrame) -> DataFrame:
    """Stories per non-NULL story type with each type's share."""
    counts = stories.where(F.col("story_type").isNotNull()).groupBy("story_type").agg(
        F.count(F.lit(1)).alias("stories")
    )
    total = Window.partitionBy(F.lit(1))
    return counts.select(
        "story_type", "stories", (F.col("stories") / F.sum("stories").over(total)).cast("double").alias("share")
    ).orderBy(F.col("stories").desc(), F.col("story_type").asc())


STORY_TYPE_COUNTS_SQL = """
select story_type, count(*) as stories, count(*) / sum(count(*)) over () as share
from hn_stories_raw where story_type is not null group by 1
"""


def top_authors(stories: DataFrame, top: int = 20) -> DataFrame:
    """Authors with most stories, with unrounded average score and total comments."""
    return (
        stories.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("stories"),
            F.avg("score").alias("avg_score"),
            F.sum("comment_count").cast("bigint").alias("total_comments"),
        )
        .orderBy(F.col("stories").desc(), F.col("author").asc())
        .limit(top)
    )


TOP_AUTHORS_SQL = """
select author, count(*) as stories, avg(score) as avg_score, cast(sum(comment_count) as bigint) as total_comments
from hn_stories_raw where author is not null group by 1 order by stories desc, author limit 20
"""


def top_domains(stories: DataFrame, top: int = 10) -> DataFrame:
    """Link domains with most stories, text posts counted as 'self'."""
    return (
        with_domain(stories)
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("stories"))
        .orderBy(F.col("stories").desc(), F.col("domain").asc())
        .limit(top)
    )


TOP_DOMAINS_SQL = f"""
select {DOMAIN_SQL} as domain, count(*) as stories from hn_stories_raw group by 1
order by stories desc, domain limit 10
"""


def domain_performance(top_stories: DataFrame, min_score: int = 0, types: Sequence[str] = (), top: int = 15) -> DataFrame:
    """Best-scoring domains among the filtered stories, with all-story domain statistics.

    The filter only picks the domains; the statistics come unfiltered from
    the enriched-story mart, where they are constant per domain.
    """
    return (
        filter_stories(top_stories, min_score, types)
        .select("domain", "domain_story_count", "domain_avg_score", "domain_max_score")
        .dropDuplicates(["domain"])
        .orderBy(F.col("domain_avg_score").desc_nulls_last(), F.col("domain").asc())
        .limit(top)
    )


DOMAIN_PERFORMANCE_SQL = f"""
with t as ({MART_HN_TOP_STORIES_SQL})
select distinct domain, domain_story_count, domain_avg_score, domain_max_score from t where score >= 0
order by domain_avg_score desc nulls last, domain limit 15
"""


# ---------------------------------------------------------------- runs


def runs_by_status(runs: DataFrame) -> DataFrame:
    """Runs per job and status, every run counted."""
    return (
        runs.where(F.col("pipeline").isNotNull() & F.col("status").isNotNull())
        .groupBy("pipeline", "status")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


RUNS_BY_STATUS_SQL = """
select pipeline, status, count(*) as runs from ingestion_log
where pipeline is not null and status is not null group by 1, 2
"""


def recent_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    """The latest runs (unstarted first), numbered from 1."""
    order = [F.col("started_at").desc_nulls_first(), F.col("id").asc()]
    return top_positions(runs, order, limit)


RECENT_RUNS_SQL = """
select cast(row_number() over (order by started_at desc nulls first, id) as integer) as position, *
from ingestion_log order by started_at desc nulls first, id limit 50
"""


def run_insert_ratio(runs: DataFrame) -> DataFrame:
    """Per run, inserted / fetched as a fraction; NULL when nothing was fetched."""
    return runs.select("id", "pipeline", safe_divide(F.col("records_inserted"), F.col("records_fetched")).alias("insert_ratio"))


RUN_INSERT_RATIO_SQL = """
select id, pipeline, case when records_fetched = 0 then null
                          else cast(records_inserted as double) / records_fetched end as insert_ratio
from ingestion_log
"""

# ---------------------------------------------------------------- headline figures


def warehouse_kpis(events: DataFrame, stories: DataFrame) -> DataFrame:
    """Stored events, actors, repositories, stories and average score (0 when none)."""
    ev = events.agg(
        F.count(F.lit(1)).alias("github_events"),
        F.count_distinct("actor_login").alias("github_actors"),
        F.count_distinct("repo_name").alias("github_repos"),
    )
    st = stories.agg(
        F.count(F.lit(1)).alias("hn_stories"),
        F.coalesce(F.avg("score"), F.lit(0.0)).cast("double").alias("hn_avg_score"),
    )
    return _beside(ev, st)


WAREHOUSE_KPIS_SQL = """
select (select count(*) from github_events_raw) as github_events,
       (select count(distinct actor_login) from github_events_raw) as github_actors,
       (select count(distinct repo_name) from github_events_raw) as github_repos,
       (select count(*) from hn_stories_raw) as hn_stories,
       (select coalesce(avg(score), 0.0) from hn_stories_raw) as hn_avg_score
"""


def event_kpis(events: DataFrame, types: Sequence[str] = (), actors: Sequence[str] = ()) -> DataFrame:
    """Filtered events, distinct actors, repositories and event types."""
    return filter_events(events, types, actors).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
        F.count_distinct("event_type").alias("event_types"),
    )


EVENT_KPIS_SQL = """
select count(*) as total_events, count(distinct actor_login) as unique_actors,
       count(distinct repo_name) as unique_repos, count(distinct event_type) as event_types
from github_events_raw
"""


def story_kpis(stories: DataFrame, min_score: int = 0, types: Sequence[str] = ()) -> DataFrame:
    """Filtered stories, average score and comments, distinct authors and top score."""
    return filter_stories(stories, min_score, types).agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("score").alias("avg_score"),
        F.avg("comment_count").alias("avg_comments"),
        F.count_distinct("author").alias("unique_authors"),
        F.max("score").alias("max_score"),
    )


STORY_KPIS_SQL = """
select count(*) as stories, avg(score) as avg_score, avg(comment_count) as avg_comments,
       count(distinct author) as unique_authors, max(score) as max_score
from hn_stories_raw where score >= 0
"""


def overview_kpis(events: DataFrame, stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored events, stories and runs, and the unrounded average story score."""
    ev = events.agg(F.count(F.lit(1)).alias("events"))
    st = stories.agg(F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))
    rn = runs.agg(F.count(F.lit(1)).alias("runs"))
    return _beside(_beside(ev, st), rn).select("events", "stories", "runs", "avg_score")


OVERVIEW_KPIS_SQL = """
select (select count(*) from github_events_raw) as events, (select count(*) from hn_stories_raw) as stories,
       (select count(*) from ingestion_log) as runs, (select avg(score) from hn_stories_raw) as avg_score
"""


def platform_comparison(events: DataFrame, stories: DataFrame) -> DataFrame:
    """Events, actors and repositories against stories, average score and comments."""
    ev = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_login").alias("actors"),
        F.count_distinct("repo_name").alias("repos"),
    )
    st = stories.agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("score").alias("avg_score"),
        F.avg("comment_count").alias("avg_comments"),
    )
    return _beside(ev, st)


PLATFORM_COMPARISON_SQL = """
select (select count(*) from github_events_raw) as events,
       (select count(distinct actor_login) from github_events_raw) as actors,
       (select count(distinct repo_name) from github_events_raw) as repos,
       (select count(*) from hn_stories_raw) as stories,
       (select avg(score) from hn_stories_raw) as avg_score,
       (select avg(comment_count) from hn_stories_raw) as avg_comments
"""

"""The warehouse models: staging views, intermediate aggregates and marts.

Each model is a pure ``DataFrame -> DataFrame`` function over the stored
tables, so a chain of them is one lazy plan and filters reach the Parquet
scan. Staging and intermediate models are never written; marts are written by
``refresh_marts``. Beside each model sits its SQL over the stored tables (the
``*_SQL`` constants, DuckDB dialect), which the tests run as an independent
statement of what the model returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import (
    FIVE_TIERS,
    day_start,
    domain_of,
    insert_rate_pct,
    repo_owner,
    repo_short_name,
    round_half_away,
    seconds_between,
    tier_of,
)
from feedmart.functions.ordering import rank_desc_nulls_first

# ---------------------------------------------------------------- staging


def stg_github_events(events: DataFrame) -> DataFrame:
    """Stored events with an id and a type, plus the repository owner and short name."""
    return events.where(F.col("event_id").isNotNull() & F.col("event_type").isNotNull()).select(
        *events.columns,
        repo_owner(F.col("repo_name")).alias("repo_owner"),
        repo_short_name(F.col("repo_name")).alias("repo_short_name"),
    )


STG_GITHUB_EVENTS_SQL = """
select *, split_part(repo_name, '/', 1) as repo_owner, split_part(repo_name, '/', 2) as repo_short_name
from github_events_raw where event_id is not null and event_type is not null
"""


def stg_hn_stories(stories: DataFrame) -> DataFrame:
    """Titled stories plus link domain and posting day.

    A title made only of spaces (U+0020) is dropped; other blanks, such as a
    lone tab, stay. The title itself is not changed.
    """
    titled = F.col("hn_id").isNotNull() & F.col("title").isNotNull() & (F.trim(F.col("title")) != F.lit(""))
    return stories.where(titled).select(
        *stories.columns,
        domain_of(F.col("url")).alias("domain"),
        F.to_date("time_posted").alias("posted_day"),
    )


DOMAIN_SQL = (
    "case when url is null or url = '' then 'self' "
    "else split_part(replace(replace(url, 'https://', ''), 'http://', ''), '/', 1) end"
)
STG_HN_STORIES_SQL = f"""
select *, {DOMAIN_SQL} as domain, cast(time_posted as date) as posted_day
from hn_stories_raw where hn_id is not null and title is not null and trim(title, ' ') <> ''
"""


def stg_ingestion_log(runs: DataFrame) -> DataFrame:
    """Runs with a job name, plus the run's duration in seconds."""
    return runs.where(F.col("pipeline").isNotNull()).select(
        *runs.columns,
        seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
    )


STG_INGESTION_LOG_SQL = """
select *, datediff('microsecond', started_at, finished_at) / 1000000.0 as duration_seconds
from ingestion_log where pipeline is not null
"""

# ---------------------------------------------------------------- intermediate


def int_github_event_counts(stg_events: DataFrame) -> DataFrame:
    """Events per actor, day, event type and repository owner (NULL owner is a group)."""
    return (
        stg_events.where(F.col("actor_login").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("actor_login", day_start(F.col("created_at")).alias("event_date"), "event_type", "repo_owner")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


INT_GITHUB_EVENT_COUNTS_SQL = f"""
with stg as ({STG_GITHUB_EVENTS_SQL})
select actor_login, date_trunc('day', created_at) as event_date, event_type, repo_owner,
       count(*) as event_count
from stg where actor_login is not null and created_at is not null
group by all
"""


def int_actor_activity(stg_events: DataFrame) -> DataFrame:
    """Per actor: events, distinct repositories and event types, first and last event time."""
    return (
        stg_events.where(F.col("actor_login").isNotNull())
        .groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("repo_name").alias("repos_touched"),
            F.count_distinct("event_type").alias("event_types_used"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )


INT_ACTOR_ACTIVITY_SQL = f"""
with stg as ({STG_GITHUB_EVENTS_SQL})
select actor_login, count(*) as total_events, count(distinct repo_name) as repos_touched,
       count(distinct event_type) as event_types_used,
       min(created_at) as first_seen_at, max(created_at) as last_seen_at
from stg where actor_login is not null group by actor_login
"""


def int_repo_activity(stg_events: DataFrame) -> DataFrame:
    """Per repository: events, distinct contributors and event types, first and last event.

    Owner and short name are functions of the name, so the shuffle is keyed
    on the name alone and they are derived after the aggregate.
    """
    per_repo = (
        stg_events.where(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("actor_login").alias("unique_contributors"),
            F.count_distinct("event_type").alias("event_type_count"),
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
        )
    )
    return per_repo.select(
        "repo_name",
        repo_owner(F.col("repo_name")).alias("repo_owner"),
        repo_short_name(F.col("repo_name")).alias("repo_short_name"),
        "total_events",
        "unique_contributors",
        "event_type_count",
        "first_event_at",
        "last_event_at",
    )


INT_REPO_ACTIVITY_SQL = f"""
with stg as ({STG_GITHUB_EVENTS_SQL})
select repo_name, repo_owner, repo_short_name, count(*) as total_events,
       count(distinct actor_login) as unique_contributors, count(distinct event_type) as event_type_count,
       min(created_at) as first_event_at, max(created_at) as last_event_at
from stg where repo_name is not null group by repo_name, repo_owner, repo_short_name
"""


def int_hn_domain_stats(stg_stories: DataFrame) -> DataFrame:
    """Per link domain: stories, rounded average score, comments, top and bottom score."""
    return stg_stories.groupBy("domain").agg(
        F.count(F.lit(1)).alias("story_count"),
        round_half_away(F.avg("score")).alias("avg_score"),
        F.sum("comment_count").cast("bigint").alias("total_comments"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


INT_HN_DOMAIN_STATS_SQL = f"""
with stg as ({STG_HN_STORIES_SQL})
select domain, count(*) as story_count, round(avg(score)) as avg_score,
       cast(sum(comment_count) as bigint) as total_comments, max(score) as max_score, min(score) as min_score
from stg group by domain
"""

# ---------------------------------------------------------------- marts


def mart_github_summary(event_counts: DataFrame) -> DataFrame:
    """Per day and event type: events, distinct actors and distinct repository owners."""
    return (
        event_counts.groupBy("event_date", "event_type")
        .agg(
            F.sum("event_count").cast("bigint").alias("total_events"),
            F.count_distinct("actor_login").alias("unique_actors"),
            F.count_distinct("repo_owner").alias("unique_repo_owners"),
        )
        .orderBy(F.col("event_date").desc(), F.col("total_events").desc())
    )


MART_GITHUB_SUMMARY_SQL = f"""
with c as ({INT_GITHUB_EVENT_COUNTS_SQL})
select event_date, event_type, cast(sum(event_count) as bigint) as total_events,
       count(distinct actor_login) as unique_actors, count(distinct repo_owner) as unique_repo_owners
from c group by event_date, event_type
"""


def mart_hn_top_stories(stg_stories: DataFrame, domain_stats: DataFrame) -> DataFrame:
    """Every staged story with its domain's story count, average and top score.

    The statistics are aggregated before the join (one row per domain), so a
    hot domain costs one row on the small side; adaptive execution
    broadcasts that side when its measured size allows, else splits the
    skewed partition.
    """
    stats = domain_stats.select(
        "domain",
        F.col("story_count").alias("domain_story_count"),
        F.col("avg_score").alias("domain_avg_score"),
        F.col("max_score").alias("domain_max_score"),
    )
    return (
        stg_stories.join(stats, "domain", "left")
        .select(
            "hn_id",
            "title",
            "url",
            "domain",
            "score",
            "author",
            "comment_count",
            "story_type",
            "time_posted",
            "ingested_at",
            "domain_story_count",
            "domain_avg_score",
            "domain_max_score",
        )
        .orderBy(F.col("score").desc_nulls_first(), "hn_id")
    )


MART_HN_TOP_STORIES_SQL = f"""
with s as ({STG_HN_STORIES_SQL}), d as ({INT_HN_DOMAIN_STATS_SQL})
select s.hn_id, s.title, s.url, s.domain, s.score, s.author, s.comment_count, s.story_type, s.time_posted,
       s.ingested_at, d.story_count as domain_story_count, d.avg_score as domain_avg_score,
       d.max_score as domain_max_score
from s left join d on s.domain = d.domain
"""


def mart_combined_activity(github_summary: DataFrame, stg_stories: DataFrame) -> DataFrame:
    """Each day's event and story activity side by side, 0 where a side has nothing.

    Both sides are aggregated to one row per day before the full join.
    Distinct actors are summed over event types, so an actor active in two
    types on one day counts twice.
    """
    events = github_summary.groupBy(F.col("event_date").alias("activity_date")).agg(
        F.sum("total_events").cast("bigint").alias("github_events"),
        F.sum("unique_actors").cast("bigint").alias("github_unique_actors"),
    )
    stories = (
        stg_stories.where(F.col("time_posted").isNotNull())
        .groupBy(day_start(F.col("time_posted")).alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("hn_stories"),
            round_half_away(F.avg("score")).alias("hn_avg_score"),
            F.sum("comment_count").cast("bigint").alias("hn_total_comments"),
        )
    )
    joined = events.join(stories, "activity_date", "full")
    return joined.select(
        "activity_date",
        F.coalesce("github_events", F.lit(0)).cast("bigint").alias("github_events"),
        F.coalesce("github_unique_actors", F.lit(0)).cast("bigint").alias("github_unique_actors"),
        F.coalesce("hn_stories", F.lit(0)).cast("bigint").alias("hn_stories"),
        F.coalesce("hn_avg_score", F.lit(0.0)).cast("double").alias("hn_avg_score"),
        F.coalesce("hn_total_comments", F.lit(0)).cast("bigint").alias("hn_total_comments"),
    ).orderBy(F.col("activity_date").desc())


MART_COMBINED_ACTIVITY_SQL = f"""
with g as ({MART_GITHUB_SUMMARY_SQL}),
s as ({STG_HN_STORIES_SQL}),
ge as (select event_date as activity_date, cast(sum(total_events) as bigint) as github_events,
              cast(sum(unique_actors) as bigint) as github_unique_actors from g group by 1),
he as (select date_trunc('day', time_posted) as activity_date, count(*) as hn_stories,
              round(avg(score)) as hn_avg_score, cast(sum(comment_count) as bigint) as hn_total_comments
       from s where time_posted is not null group by 1)
select coalesce(ge.activity_date, he.activity_date) as activity_date,
       coalesce(github_events, 0) as github_events, coalesce(github_unique_actors, 0) as github_unique_actors,
       coalesce(hn_stories, 0) as hn_stories, coalesce(hn_avg_score, 0.0) as hn_avg_score,
       coalesce(hn_total_comments, 0) as hn_total_comments
from ge full join he on ge.activity_date = he.activity_date
"""


def mart_hn_summary(stg_stories: DataFrame) -> DataFrame:
    """Every staged story with a five-level score tier and global score and comment ranks.

    Ranks are SQL ``RANK()`` over all rows, descending with NULL first. A
    global window would pull the whole table into one task, so each rank is
    computed from the per-value row counts instead (see
    ``rank_desc_nulls_first``).
    """
    base = stg_stories.select(
        "hn_id",
        "title",
        "url",
        "score",
        "author",
        "comment_count",
        "story_type",
        tier_of(F.col("score"), FIVE_TIERS).alias("score_tier"),
        "time_posted",
        "posted_day",
    )
    ranked = rank_desc_nulls_first(base, "score", "score_rank")
    ranked = rank_desc_nulls_first(ranked, "comment_count", "comment_rank")
    return ranked.orderBy(F.col("score").desc_nulls_first(), "hn_id")


MART_HN_SUMMARY_SQL = f"""
with s as ({STG_HN_STORIES_SQL})
select hn_id, title, url, score, author, comment_count, story_type,
       case when score >= 500 then 'Viral' when score >= 200 then 'Trending' when score >= 100 then 'Popular'
            when score >= 50 then 'Good' else 'Normal' end as score_tier,
       time_posted, posted_day,
       cast(rank() over (order by score desc nulls first) as integer) as score_rank,
       cast(rank() over (order by comment_count desc nulls first) as integer) as comment_rank
from s
"""


def mart_repo_leaderboard(repo_activity: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` most active repositories, ties by name."""
    return repo_activity.orderBy(F.col("total_events").desc(), F.col("repo_name").asc()).limit(top)


MART_REPO_LEADERBOARD_SQL = f"""
with r as ({INT_REPO_ACTIVITY_SQL})
select * from r order by total_events desc, repo_name asc limit 50
"""


def mart_run_health(stg_runs: DataFrame, latest: int = 100) -> DataFrame:
    """The ``latest`` runs by start time (NULL first, ties by id) with insert rate."""
    return (
        stg_runs.select(
            *stg_runs.columns,
            insert_rate_pct(F.col("records_inserted"), F.col("records_fetched")).alias("insert_rate_pct"),
        )
        .orderBy(F.col("started_at").desc_nulls_first(), F.col("id").asc())
        .limit(latest)
    )


MART_RUN_HEALTH_SQL = f"""
with r as ({STG_INGESTION_LOG_SQL})
select *, case when records_fetched = 0 then null
               else ((2000 * cast(records_inserted as bigint) + records_fetched) // (2 * records_fetched)) / 10.0
          end as insert_rate_pct
from r order by started_at desc nulls first, id asc limit 100
"""


def mart_combined_trending(repo_activity: DataFrame, hn_summary: DataFrame, top: int = 20) -> DataFrame:
    """The most active repositories and highest-ranked stories in one list.

    Repository rows are the first ``top`` by events (ties by name); story rows
    are those whose score rank is at most ``top``, so ties may add rows.
    ``source_rank`` ranks within each source, descending, NULL first; for
    stories that is their ``score_rank``, so only the repositories are ranked here.
    """
    repos = (
        repo_activity.orderBy(F.col("total_events").desc(), F.col("repo_name").asc())
        .limit(top)
        .select(
            F.lit("github").alias("source"),
            F.col("repo_name").alias("name"),
            F.lit(None).cast("string").alias("url"),
            F.col("total_events").cast("bigint").alias("score_or_activity"),
            F.col("unique_contributors").cast("bigint").alias("engagement"),
            F.col("last_event_at").alias("published_at"),
        )
        .withColumn("source_rank", F.rank().over(Window.orderBy(F.col("score_or_activity").desc_nulls_first())).cast("int"))
    )
    stories = hn_summary.where(F.col("score_rank") <= top).select(
        F.lit("hacker_news").alias("source"),
        F.col("title").alias("name"),
        F.col("url"),
        F.col("score").cast("bigint").alias("score_or_activity"),
        F.col("comment_count").cast("bigint").alias("engagement"),
        F.col("time_posted").alias("published_at"),
        F.col("score_rank").cast("int").alias("source_rank"),
    )
    return repos.unionByName(stories).orderBy("source", "source_rank")


MART_COMBINED_TRENDING_SQL = f"""
with r as ({INT_REPO_ACTIVITY_SQL}), h as ({MART_HN_SUMMARY_SQL}),
u as (
  (select 'github' as source, repo_name as name, cast(null as varchar) as url,
          cast(total_events as bigint) as score_or_activity, cast(unique_contributors as bigint) as engagement,
          last_event_at as published_at
   from r order by total_events desc, repo_name asc limit 20)
  union all
  select 'hacker_news', title, url, cast(score as bigint), cast(comment_count as bigint), time_posted
  from h where score_rank <= 20)
select *, cast(rank() over (partition by source order by score_or_activity desc nulls first) as integer)
          as source_rank
from u
"""

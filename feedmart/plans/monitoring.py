"""Feed-health reports over the landed captures and the stored events.

They answer operational questions about the polling itself: how much of each
poll was already known (to size the polling interval), how fast stories gain
points and comments between ranking polls, how long stories stay ranked,
which stories were retitled
between polls, how late events are delivered, how much of the activity comes
from bot accounts, how activity spreads over repository languages, how many
actors come back on the days after their first event, and when loader runs
failed several times in a row.

Each report keys its heavy work by record id (event id or story id), which is
never hot, and finishes with a partial + final aggregation over a small key
(poll, story or day). Beside each report whose result SQL can state sits its
statement (``*_SQL``, DuckDB dialect over the tables of the same names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.ordering import positions
from feedmart.functions import is_blank_unicode, iso_text_to_utc, missing_text, safe_divide, seconds_between, strip_unicode

# Suffix GitHub gives the logins of app (bot) accounts.
BOT_LOGIN_SUFFIX = "[bot]"

# Lag beyond which an event counts as delivered late, in seconds.
LATE_AFTER_SECONDS = 3600

# Rank accuracy of the lag percentiles: the returned value's rank is within
# count / LAG_PERCENTILE_ACCURACY of the exact rank.
LAG_PERCENTILE_ACCURACY = 10_000


def _pct(part: Column, whole: Column) -> Column:
    return F.round(safe_divide(part * F.lit(100.0), whole), 2)


# ---------------------------------------------------------------- poll overlap


def poll_overlap(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per event poll: distinct event ids, how many were already stored or seen earlier, how many were new.

    An id is ``stored_before`` a poll when the warehouse row of that id was
    ingested before the poll fetched it, and ``seen_earlier`` when a poll
    with a lower ``poll_id`` (polls are numbered in arrival order) carried
    it. Records without an id are not counted.

    The feed and the stored ids meet in one join on the event id; the
    earliest poll of each id and the one-row-per-(poll, id) choice are
    windows over the same id partitioning, so only the final per-poll
    aggregation shuffles again.
    """
    rows = feed.where(~missing_text(F.col("id"))).select("poll_id", "id", "fetched_at")
    known = stored.select(F.col("event_id").alias("id"), F.col("ingested_at"))
    joined = rows.join(known, "id", "left")
    per_id = Window.partitionBy("id")
    per_poll_id = Window.partitionBy("id", "poll_id").orderBy(F.col("fetched_at").asc())
    marked = (
        joined.withColumn("_first_poll", F.min("poll_id").over(per_id))
        .withColumn("_copy", F.row_number().over(per_poll_id))
        .where(F.col("_copy") == 1)
        .select(
            "poll_id",
            "fetched_at",
            (F.col("ingested_at") < F.col("fetched_at")).alias("_stored"),
            (F.col("_first_poll") < F.col("poll_id")).alias("_earlier"),
        )
    )
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    counts = marked.groupBy("poll_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("event_ids"),
        F.count(F.when(stored_flag, 1)).alias("stored_before"),
        F.count(F.when(F.col("_earlier"), 1)).alias("seen_earlier"),
        F.count(F.when(~stored_flag & ~F.col("_earlier"), 1)).alias("new_ids"),
    )
    return counts.select(
        "poll_id",
        "fetched_at",
        "event_ids",
        "stored_before",
        "seen_earlier",
        "new_ids",
        _pct(F.col("event_ids") - F.col("new_ids"), F.col("event_ids")).alias("overlap_pct"),
    )


POLL_OVERLAP_SQL = """
with rows as (
  select poll_id, id, fetched_at from gh_event_feed where id is not null and id <> ''
), pairs as (
  select poll_id, id, min(fetched_at) as fetched_at from rows group by poll_id, id
), firsts as (
  select id, min(poll_id) as first_poll from rows group by id
), marked as (
  select p.poll_id, p.fetched_at,
         coalesce(s.ingested_at < p.fetched_at, false) as is_stored,
         f.first_poll < p.poll_id as is_earlier
  from pairs p join firsts f using (id)
  left join github_events_raw s on s.event_id = p.id
)
select poll_id, min(fetched_at) as fetched_at, count(*) as event_ids,
       count(*) filter (where is_stored) as stored_before,
       count(*) filter (where is_earlier) as seen_earlier,
       count(*) filter (where not is_stored and not is_earlier) as new_ids,
       round(100.0 * (count(*) - count(*) filter (where not is_stored and not is_earlier)) / count(*), 2)
         as overlap_pct
from marked group by poll_id
"""


# ---------------------------------------------------------------- story velocity


def story_score_velocity(feed: DataFrame) -> DataFrame:
    """Per story: first and last observed score and comment count, and their growth per hour.

    Observations are landed story records with an id (not NULL or 0) and a
    score; the first and last are taken by poll time, then arrival order.
    Rates are NULL when the story was seen at one instant only, and the
    comment rate is NULL when either end lacks a comment count.
    Per-story minima and maxima are partial aggregates, so a story carried by
    every poll costs no more than any other.
    """
    obs = feed.where(
        F.col("id").isNotNull() & (F.col("id") != F.lit(0)) & F.col("score").isNotNull()
    ).select(
        "id",
        "poll_id",
        F.struct("fetched_at", "seq", "score", "descendants").alias("o"),
    )
    per_story = obs.groupBy("id").agg(
        F.countDistinct("poll_id").alias("polls"),
        F.min("o").alias("f"),
        F.max("o").alias("l"),
    )
    hours = seconds_between(F.col("f.fetched_at"), F.col("l.fetched_at")) / F.lit(3600.0)
    rate_hours = F.when(hours > 0, hours)
    return per_story.select(
        F.col("id").alias("hn_id"),
        "polls",
        F.col("f.fetched_at").alias("first_seen"),
        F.col("l.fetched_at").alias("last_seen"),
        F.col("f.score").alias("first_score"),
        F.col("l.score").alias("last_score"),
        F.col("f.descendants").alias("first_comments"),
        F.col("l.descendants").alias("last_comments"),
        F.round(hours, 4).alias("hours_observed"),
        F.round((F.col("l.score") - F.col("f.score")) / rate_hours, 4).alias("score_per_hour"),
        F.round((F.col("l.descendants") - F.col("f.descendants")) / rate_hours, 4).alias(
            "comments_per_hour"
        ),
    )


STORY_SCORE_VELOCITY_SQL = """
with obs as (
  select * from hn_story_feed where id is not null and id <> 0 and score is not null
), ends as (
  select id, count(distinct poll_id) as polls,
         min(struct_pack(fetched_at, seq, score, descendants)) as f,
         max(struct_pack(fetched_at, seq, score, descendants)) as l
  from obs group by id
), h as (
  select *, (epoch_us(l.fetched_at) - epoch_us(f.fetched_at)) / 1e6 / 3600.0 as hours from ends
)
select id as hn_id, polls, f.fetched_at as first_seen, l.fetched_at as last_seen,
       f.score as first_score, l.score as last_score,
       f.descendants as first_comments, l.descendants as last_comments,
       round(hours, 4) as hours_observed,
       round((l.score - f.score) / case when hours > 0 then hours end, 4) as score_per_hour,
       round((l.descendants - f.descendants) / case when hours > 0 then hours end, 4) as comments_per_hour
from h
"""


# ---------------------------------------------------------------- delivery lag


def late_event_lag(feed: DataFrame) -> DataFrame:
    """Per event day: how long after creation events were first fetched.

    For each event id the lag is its earliest poll time minus its creation
    time, taken from the earliest-arriving copy whose ``created_at`` parses.
    Days are creation days (UTC). Percentiles are approximate with a bounded
    rank error (see ``LAG_PERCENTILE_ACCURACY``): an exact percentile would
    hold a whole day's lags in one task, which does not scale.
    """
    created = iso_text_to_utc(F.col("created_at"))
    per_id = (
        feed.where(~missing_text(F.col("id")))
        .select("id", "fetched_at", F.when(created.isNotNull(), F.struct(F.col("seq"), created.alias("ts"))).alias("c"))
        .groupBy("id")
        .agg(F.min("fetched_at").alias("first_fetched"), F.min("c").getField("ts").alias("created"))
        .where(F.col("created").isNotNull())
    )
    lag = seconds_between(F.col("created"), F.col("first_fetched"))
    lags = per_id.select(F.to_date("created").alias("day"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], LAG_PERCENTILE_ACCURACY)
    per_day = lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late_events"),
        F.min("lag").alias("min_lag_seconds"),
        q.alias("_q"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return per_day.select(
        "day",
        "events",
        "late_events",
        _pct(F.col("late_events"), F.col("events")).alias("late_pct"),
        "min_lag_seconds",
        F.col("_q")[0].alias("p50_lag_seconds"),
        F.col("_q")[1].alias("p90_lag_seconds"),
        F.col("_q")[2].alias("p99_lag_seconds"),
        "max_lag_seconds",
    )


# ---------------------------------------------------------------- bot share


def actor_bot_share(events: DataFrame) -> DataFrame:
    """Per day of stored events: events and distinct actors by bot accounts and by people.

    A bot is an actor whose login ends in ``[bot]``; events without a login
    count as ``unknown_events``. ``bot_pct`` is the bot share of the events
    whose actor is known. Events without a creation time are left out.
    """
    login = F.col("actor_login")
    kind = F.when(login.isNull(), F.lit("unknown")).when(login.endswith(BOT_LOGIN_SUFFIX), "bot").otherwise("human")
    rows = events.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), kind.alias("kind"), login
    )
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("kind") == "bot", 1)).alias("bot_events"),
        F.count(F.when(F.col("kind") == "human", 1)).alias("human_events"),
        F.count(F.when(F.col("kind") == "unknown", 1)).alias("unknown_events"),
        F.countDistinct(F.when(F.col("kind") == "bot", login)).alias("bot_actors"),
        F.countDistinct(F.when(F.col("kind") == "human", login)).alias("human_actors"),
    )
    return per_day.select(
        "day",
        "events",
        "bot_events",
        "human_events",
        "unknown_events",
        _pct(F.col("bot_events"), F.col("bot_events") + F.col("human_events")).alias("bot_pct"),
        "bot_actors",
        "human_actors",
    )


ACTOR_BOT_SHARE_SQL = """
with r as (
  select cast(created_at as date) as day, actor_login,
         case when actor_login is null then 'unknown'
              when ends_with(actor_login, '[bot]') then 'bot' else 'human' end as kind
  from github_events_raw where created_at is not null
)
select day, count(*) as events,
       count(*) filter (where kind = 'bot') as bot_events,
       count(*) filter (where kind = 'human') as human_events,
       count(*) filter (where kind = 'unknown') as unknown_events,
       round(100.0 * count(*) filter (where kind = 'bot')
             / nullif(count(*) filter (where kind <> 'unknown'), 0), 2) as bot_pct,
       count(distinct actor_login) filter (where kind = 'bot') as bot_actors,
       count(distinct actor_login) filter (where kind = 'human') as human_actors
from r group by day
"""


# ---------------------------------------------------------------- retitled stories


def story_title_changes(feed: DataFrame) -> DataFrame:
    """Stories whose title changed between the ranking polls that carried them.

    Titles are compared with leading and trailing Unicode white space
    removed, so re-padding is not a change; blank titles and records without
    a real id (NULL or 0) are ignored. One row per story with at least two
    distinct titles: how many, the first and last title by poll time (then
    arrival order), when the story was first and last seen, and the poll time
    of the first record whose title differs from the first title.
    """
    obs = feed.where(
        F.col("id").isNotNull() & (F.col("id") != F.lit(0)) & ~is_blank_unicode(F.col("title"))
    ).select("id", "fetched_at", "seq", strip_unicode(F.col("title")).alias("title"))
    ends = obs.groupBy("id").agg(
        F.countDistinct("title").alias("titles"),
        F.count(F.lit(1)).alias("observations"),
        F.min(F.struct("fetched_at", "seq", "title")).alias("f"),
        F.max(F.struct("fetched_at", "seq", "title")).alias("l"),
    ).where(F.col("titles") > 1)
    changed = (
        obs.join(ends.select("id", F.col("f.title").alias("_first_title")), "id")
        .where(F.col("title") != F.col("_first_title"))
        .groupBy("id")
        .agg(F.min("fetched_at").alias("changed_at"))
    )
    return ends.join(changed, "id").select(
        F.col("id").alias("hn_id"),
        "titles",
        "observations",
        F.col("f.title").alias("first_title"),
        F.col("l.title").alias("last_title"),
        F.col("f.fetched_at").alias("first_seen"),
        "changed_at",
        F.col("l.fetched_at").alias("last_seen"),
    )


# ---------------------------------------------------------------- languages


def language_activity(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Per repository language: listed repositories, those with stored events, their events and stars.

    Languages come from the repository table (NULL as ``unknown``); events
    of repositories missing from it are not counted. Events are first
    counted per repository with a partial + final aggregate, so a repository
    holding a large share of all events reaches the join as one row; the join
    then pairs two per-repository tables.
    """
    per_repo = (
        events.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(F.count(F.lit(1)).alias("_events"))
    )
    listed = repos.select("repo_id", F.coalesce(F.col("language"), F.lit("unknown")).alias("language"), "stars")
    joined = listed.join(per_repo, "repo_id", "left")
    per_language = joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.count("_events").alias("active_repositories"),
        F.coalesce(F.sum("_events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("stars"), F.lit(0)).alias("total_stars"),
        F.avg("stars").alias("_avg_stars"),
    )
    return per_language.select(
        "language",
        "repositories",
        "active_repositories",
        "events",
        "total_stars",
        F.round("_avg_stars", 1).alias("avg_stars"),
        F.round(safe_divide(F.col("events"), F.col("active_repositories")), 2).alias("events_per_active_repo"),
    )


LANGUAGE_ACTIVITY_SQL = """
with per_repo as (
  select repo_id, count(*) as n from github_events_raw where repo_id is not null group by repo_id
)
select coalesce(r.language, 'unknown') as language, count(*) as repositories,
       count(p.n) as active_repositories, coalesce(sum(p.n), 0) as events,
       coalesce(sum(r.stars), 0) as total_stars, round(avg(r.stars), 1) as avg_stars,
       round(coalesce(sum(p.n), 0) / nullif(count(p.n), 0), 2) as events_per_active_repo
from github_repos_raw r left join per_repo p using (repo_id)
group by coalesce(r.language, 'unknown')
"""


# ---------------------------------------------------------------- failure streaks


def run_failure_streaks(runs: DataFrame) -> DataFrame:
    """Per pipeline, each unbroken series of failed loader runs.

    Runs are ordered by start time, then id, within their pipeline; any run
    whose status is not ``failed`` (including running and NULL) ends a
    series. One row per series: its first and last start, how many runs it
    holds, and the first run's error message.

    A window per pipeline would put all runs of a pipeline into one task, and
    there are only a few pipelines. Instead every run gets its position in
    the whole ordered log and every failed run its position among failed
    runs, both from range-partitioned sorts; the difference of the two is
    the number of successful runs before it, which is constant exactly
    within a series, so a plain aggregation groups each series.
    """
    order = [F.col("pipeline").asc_nulls_first(), F.col("started_at").asc_nulls_first(), F.col("id").asc()]
    keyed = runs.select("id", "pipeline", "started_at", "status", "error_message")
    everywhere = positions(keyed, order, "_all").select("id", "_all")
    failed = keyed.where(F.col("status") == F.lit("failed"))
    among_failed = positions(failed, order, "_failed")
    series = among_failed.join(everywhere, "id").withColumn("_series", F.col("_all") - F.col("_failed"))
    per_series = series.groupBy("pipeline", "_series").agg(
        F.min(F.struct("started_at", "id", "error_message")).alias("_first"),
        F.max(F.struct("started_at", "id")).alias("_last"),
        F.count(F.lit(1)).alias("failed_runs"),
    )
    return per_series.select(
        "pipeline",
        F.col("_first.started_at").alias("first_started_at"),
        F.col("_last.started_at").alias("last_started_at"),
        "failed_runs",
        F.col("_first.id").alias("first_run_id"),
        F.col("_first.error_message").alias("first_error"),
    )


RUN_FAILURE_STREAKS_SQL = """
with o as (
  select *, row_number() over (order by pipeline nulls first, started_at nulls first, id) as p
  from ingestion_log
), f as (
  select *, p - row_number() over (order by pipeline nulls first, started_at nulls first, id) as series
  from o where status = 'failed'
)
select pipeline,
       min(started_at) as first_started_at,
       max(started_at) as last_started_at,
       count(*) as failed_runs,
       arg_min(id, (started_at, id)) as first_run_id,
       arg_min(error_message, (started_at, id)) as first_error
from f group by pipeline, series
"""


# ---------------------------------------------------------------- rank history

# Ranks shown on the first page of the ranking (1..FRONT_PAGE_RANKS).
FRONT_PAGE_RANKS = 30


def story_rank_history(rankings: DataFrame) -> DataFrame:
    """Per story id: how often and how high the ranking polls listed it, and for how long.

    Every ranking poll lists story ids in rank order (rank 1 first). One row
    per listed id: the polls that listed it, those that listed it on the
    front page, its best and average rank, and the first and last poll time
    at which it was listed. A poll landed more than once counts once, at its
    best rank for the id. Exploding a poll's list is map-side; both
    aggregates are partial + final, so a story listed by every poll costs no
    more than any other.
    """
    listed = rankings.select(
        "poll_id", "fetched_at", F.posexplode("ids").alias("_pos", "id")
    ).select("poll_id", "fetched_at", "id", (F.col("_pos") + 1).alias("rank"))
    per_poll = listed.groupBy("id", "poll_id").agg(
        F.min("rank").alias("rank"), F.min("fetched_at").alias("fetched_at")
    )
    per_id = per_poll.groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("rank") <= FRONT_PAGE_RANKS, 1)).alias("front_page_polls"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("_avg_rank"),
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
    )
    return per_id.select(
        F.col("id").alias("hn_id"),
        "polls",
        "front_page_polls",
        F.col("best_rank").cast("int").alias("best_rank"),
        F.round("_avg_rank", 2).alias("avg_rank"),
        "first_listed_at",
        "last_listed_at",
        F.round(seconds_between(F.col("first_listed_at"), F.col("last_listed_at")) / F.lit(3600.0), 4).alias(
            "hours_listed"
        ),
    )


STORY_RANK_HISTORY_SQL = f"""
with listed as (
  select poll_id, fetched_at, unnest(ids) as id, generate_subscripts(ids, 1) as rank from hn_rankings
), per_poll as (
  select id, poll_id, min(rank) as rank, min(fetched_at) as fetched_at from listed group by id, poll_id
)
select id as hn_id, count(*) as polls,
       count(*) filter (where rank <= {FRONT_PAGE_RANKS}) as front_page_polls,
       cast(min(rank) as integer) as best_rank, round(avg(rank), 2) as avg_rank,
       min(fetched_at) as first_listed_at, max(fetched_at) as last_listed_at,
       round((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 / 3600.0, 4) as hours_listed
from per_poll group by id
"""


# ---------------------------------------------------------------- actor retention


def actor_retention(events: DataFrame) -> DataFrame:
    """Per first-activity day (cohort) and day offset: how many of its actors were active again.

    An actor's cohort is the UTC day of its first stored event; an actor is
    active on a day when it has a stored event that day. Offset 0 is the
    cohort day itself (every actor of the cohort). Events without an actor
    login or a creation time are left out.

    Activity is first reduced to distinct (actor, day) pairs, so a hot actor
    contributes one row per active day; the cohort of each actor is a
    per-actor minimum over those pairs, joined back on the actor.
    """
    active = (
        events.where(F.col("actor_login").isNotNull() & F.col("created_at").isNotNull())
        .select("actor_login", F.to_date("created_at").alias("day"))
        .distinct()
    )
    cohorts = active.groupBy("actor_login").agg(F.min("day").alias("cohort_day"))
    per_offset = (
        active.join(cohorts, "actor_login")
        .select("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )
    # Every actor is active on its cohort day, so offset 0 holds the cohort's size;
    # the window runs over the small per-offset table, one cohort per group.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_actors"))).over(Window.partitionBy("cohort_day"))
    return per_offset.select(
        "cohort_day",
        "day_offset",
        size.alias("cohort_actors"),
        "active_actors",
        _pct(F.col("active_actors"), size).alias("retained_pct"),
    )


ACTOR_RETENTION_SQL = """
with active as (
  select distinct actor_login, cast(created_at as date) as day
  from github_events_raw where actor_login is not null and created_at is not null
), cohorts as (
  select actor_login, min(day) as cohort_day from active group by actor_login
), sized as (
  select cohort_day, count(*) as cohort_actors from cohorts group by cohort_day
), per_offset as (
  select c.cohort_day, datediff('day', c.cohort_day, a.day) as day_offset, count(*) as active_actors
  from active a join cohorts c using (actor_login) group by 1, 2
)
select p.cohort_day, cast(p.day_offset as integer) as day_offset, s.cohort_actors, p.active_actors,
       round(100.0 * p.active_actors / s.cohort_actors, 2) as retained_pct
from per_offset p join sized s using (cohort_day)
"""

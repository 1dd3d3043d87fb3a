"""The repository table: lookups, lists of popular repositories, and filling it from events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.ordering import top_positions
from feedmart.schemas import EVENT_LENGTH_LIMITS, TABLES
from feedmart.session import shared_dir
from feedmart.sources.warehouse import Warehouse

DETAIL_COLUMNS = (
    "repo_id",
    "owner",
    "language",
    "stars",
    "forks",
    "open_issues",
    "description",
    "html_url",
    "created_at",
    "updated_at",
)


def enrich_repos(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Repository details for every repository name seen in the events.

    Names match exactly. When several repositories share a name the one
    with the greatest ``repo_id`` wins (a partial + final aggregate, so a
    hot name never gathers its rows in one task); a name without a match
    gets NULL details. Both sides are reduced to one row per name before
    the join.
    """
    names = events.where(F.col("repo_name").isNotNull()).select("repo_name").distinct()
    latest = (
        repos.where(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(F.max_by(F.struct(*DETAIL_COLUMNS), F.col("repo_id")).alias("_d"))
        .select("repo_name", *[F.col(f"_d.{c}").alias(c) for c in DETAIL_COLUMNS])
    )
    return names.join(latest, "repo_name", "left")


ENRICH_REPOS_SQL = """
with names as (select distinct repo_name from github_events_raw where repo_name is not null),
latest as (select * exclude (rn) from (
  select *, row_number() over (partition by repo_name order by repo_id desc) as rn
  from github_repos_raw where repo_name is not null) where rn = 1)
select n.repo_name, l.repo_id, l.owner, l.language, l.stars, l.forks, l.open_issues, l.description,
       l.html_url, l.created_at, l.updated_at
from names n left join latest l on n.repo_name = l.repo_name
"""


def trending_repos(repos: DataFrame, language: str = "", since: str = "daily", top: int = 30) -> DataFrame:
    """The most-starred repositories above 100 stars, optionally for one language.

    ``language`` matches ignoring case; '' means any. ``since`` is accepted
    for compatibility and ignored. Ties in stars go to the lower id.
    """
    del since
    kept = repos.where(F.col("stars") > 100)
    if language:
        kept = kept.where(F.lower(F.col("language")) == F.lit(language.lower()))
    cols = ["repo_id", "repo_name", "owner", "language", "stars", "forks", "description", "html_url"]
    return top_positions(
        kept.select(*cols), [F.col("stars").desc(), F.col("repo_id").asc()], top, name="rank"
    )


TRENDING_REPOS_SQL = """
select cast(row_number() over (order by stars desc, repo_id) as integer) as rank,
       repo_id, repo_name, owner, language, stars, forks, description, html_url
from github_repos_raw where stars > 100 order by stars desc, repo_id limit 30
"""


def daily_star_gainers(events: DataFrame, repos: DataFrame, language: str = "", top: int = 30) -> DataFrame:
    """For each day the ``top`` repositories that were given the most stars, optionally of one language.

    A star is an event of type WatchEvent. Ties go to the lower name. The rows
    of a day are counted per repository first, and each task ranks its own part
    of a day before the rest is compared, so a busy day doesn't fill one task.
    """
    gained = (
        events.where("event_type = 'WatchEvent' AND repo_name IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(F.to_date("created_at").alias("day"), "repo_name").agg(F.count("*").alias("stars_gained"))
    )
    details = enrich_repos(gained, repos).select("repo_name", "language", "stars")
    found = gained.join(details, "repo_name", "left")
    if language:
        found = found.where(F.lower("language") == language.lower())
    order = Window.partitionBy("day").orderBy(F.desc("stars_gained"), "repo_name")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "day", "rank", "repo_name", "stars_gained", "language", "stars"
    )


DAILY_STAR_GAINERS_SQL = """
with g as (select cast(created_at as date) as day, repo_name, count(*) as stars_gained from github_events_raw
  where event_type = 'WatchEvent' and repo_name is not null and created_at is not null group by 1, 2),
d as (select repo_name, arg_max(coalesce(language, ''), repo_id) as language, arg_max(coalesce(stars, -1), repo_id) as stars
  from github_repos_raw where repo_name is not null group by repo_name),
r as (select g.day, cast(row_number() over (partition by g.day order by stars_gained desc, g.repo_name) as integer) as rank,
  g.repo_name, stars_gained, nullif(language, '') as language, nullif(stars, -1) as stars
  from g left join d on g.repo_name = d.repo_name)
select * from r where rank <= 30
"""


def named_repos(*events: DataFrame) -> DataFrame:
    """Each repository that event records name: repo_id and its name in the latest record.

    Records without a time are the earliest; of names as late, the lowest
    counts. Names that are empty or too long for the table name none. Records
    are reduced to one per id and name before they are compared.
    """
    records = None
    for frame in events:
        part = frame.select("repo_id", "repo_name", "created_at")
        records = part if records is None else records.unionByName(part)
    longest = EVENT_LENGTH_LIMITS["repo_name"]
    names = (
        records.where(F.col("repo_id").isNotNull() & F.length("repo_name").between(1, longest))
        .groupBy("repo_id", "repo_name").agg(F.max("created_at").alias("named_at"))
    )
    age = -F.unix_micros(F.col("named_at").cast("timestamp"))
    latest = F.min(F.struct(F.col("named_at").isNull(), age, "repo_name"))
    return names.groupBy("repo_id").agg(latest.alias("latest")).select("repo_id", "latest.repo_name")


def fill_repo_catalog(warehouse: Warehouse, named: DataFrame, clock: dt.datetime) -> None:
    """Put repositories that are new, or have a new name, into the repository table; the others stay as they are.

    Events tell the id and name only. The counts of a new repository are 0 and
    its other details NULL; a renamed one keeps its details.
    """
    shared_dir(warehouse.spark)
    stored = warehouse.table("github_repos_raw")
    news = named.join(stored.select("repo_id", "repo_name"), ["repo_id", "repo_name"], "left_anti")
    owner = F.when(F.contains("repo_name", F.lit("/")), F.substring_index("repo_name", "/", 1))
    made = {
        "owner": F.when(F.length(owner) <= EVENT_LENGTH_LIMITS["actor_login"], owner),
        "ingested_at": F.lit(clock.replace(tzinfo=None)).cast("timestamp_ntz"),
    }
    defaults = {"stars": F.lit(0), "forks": F.lit(0), "open_issues": F.lit(0)}
    details = stored.drop("repo_name", *made).withColumn("known", F.lit(True))
    rows = news.join(details, "repo_id", "left")
    for field in TABLES["github_repos_raw"]:
        if field.name in defaults:
            value = F.when(F.col("known"), F.col(field.name)).otherwise(defaults[field.name])
            rows = rows.withColumn(field.name, value.cast(field.dataType))
    warehouse.merge("github_repos_raw", rows.withColumns(made).select(TABLES["github_repos_raw"].names))

"""What the story table doesn't tell: how stories changed over time, and which links were posted again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.validate import validate_stories
from feedmart.plans.models import stg_hn_stories


def story_versions(feed: DataFrame) -> DataFrame:
    """The history of each story's title, link, author and type, with the time from and to which each version held.

    A poll's record that changes one of them opens a new version. A link,
    author or type that a poll doesn't report keeps its last known value. A
    story has as many records as polls that list it, so its history fits a task.
    """
    polls = Window.partitionBy("hn_id").orderBy("poll_id")
    known = lambda column: F.last(column, ignorenulls=True).over(polls)
    seen = validate_stories(feed, batch=["poll_id"], keep=["poll_id", "fetched_at", "type"]).select(
        "hn_id", "poll_id", "fetched_at", "title", known("url").alias("url"), known("author").alias("author"),
        F.coalesce(known("type"), F.lit("story")).alias("story_type"),
    )
    now = F.struct("title", "url", "author", "story_type")
    opened = (
        seen.withColumn("before", F.lag(now).over(polls))
        .where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
    )
    following = F.lead("fetched_at").over(polls)
    return opened.select(
        "hn_id", F.row_number().over(polls).alias("version"), "title", "url", "author", "story_type",
        F.col("fetched_at").alias("valid_from"), following.alias("valid_to"),
        F.lead("poll_id").over(polls).isNull().alias("is_current"),
    )


def link_of(url: Column) -> Column:
    """A link in the form under which its spellings are equal.

    Without http:// or https://, the part after '#', 'www.' and slashes at the
    end; the host in lower case, the path and query as they are.
    """
    bare = F.regexp_replace(F.regexp_replace(url, r"(?i)^https?://", ""), r"(?s)#.*$", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"(?i)^www\.", ""), r"/+\z", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    return F.concat(F.lower(host), F.substr(bare, F.length(host) + 1))


def story_reposts(stories: DataFrame) -> DataFrame:
    """Links posted as two or more stories, with the first posting and the one with the best score.

    Stories without time or score come last; ties go to the lower hn_id.
    """
    staged = stg_hn_stories(stories).where("url <> ''").select("*", link_of(F.col("url")).alias("link"))
    first = F.min(F.struct(F.col("time_posted").isNull(), "time_posted", "hn_id"))
    best = F.min(F.struct(F.col("score").isNull(), (-F.col("score").cast("bigint")).alias("minus"), "hn_id"))
    return (
        staged.where("link <> ''").groupBy("link")
        .agg(
            F.count("*").alias("stories"), F.count_distinct("author").alias("authors"), first.alias("first"), best.alias("best"),
            F.min("time_posted").alias("first_posted"), F.max("time_posted").alias("last_posted"), F.max("score").alias("best_score"),
        )
        .where("stories > 1")
        .select("link", "stories", "authors", F.col("first.hn_id").alias("first_hn_id"), F.col("best.hn_id").alias("best_hn_id"),
                "first_posted", "last_posted", "best_score")
    )


#: Limits of the age groups, in hours since posting, whose stories are expected to grow alike.
AGES = (0.5, 1, 1.5, 2, 3, 4, 6, 9, 12, 24, 48)
#: Known outcomes that an age group needs to be judged by itself.
LEAST_OUTCOMES = 5


def story_score_forecast(feed: DataFrame, hours: int = 12, holdout: int = 72) -> DataFrame:
    """Each story's score when first listed, ``hours`` later if known, and as forecast from the first record alone.

    A young story still grows much, an old one hardly. So the forecast is the
    first score times the median growth of stories that were as old when first
    listed; one without posting time, or of an age with few known outcomes,
    gets the median of all. Growth is taken as the difference of ln(1 + score),
    and learned only from what polls told before the last ``holdout`` hours.
    """
    after, last = F.expr(f"interval {int(hours)} hours"), F.expr(f"interval {int(holdout)} hours")
    size = lambda score: F.log1p(F.greatest(score, F.lit(0)).cast("double"))
    seen = validate_stories(feed, batch=["poll_id"], keep=["poll_id", "fetched_at"]).withColumn(
        "first_seen", F.min("fetched_at").over(Window.partitionBy("hn_id"))
    )
    order = F.struct("fetched_at", "poll_id")
    first = F.min_by(F.struct("score", "time_posted"), order)
    later = F.min_by(F.struct("score", "fetched_at"), F.when(F.col("fetched_at") >= F.col("first_seen") + after, order))
    held_from = feed.agg((F.max("fetched_at") - last).alias("held_from"))  # one row
    known = (
        seen.groupBy("hn_id", "first_seen").agg(first.alias("first"), later.alias("later")).join(F.broadcast(held_from))
        .withColumn("age", (F.unix_micros(F.col("first_seen").cast("timestamp")) - F.unix_micros(F.col("first.time_posted").cast("timestamp"))) / 3.6e9)
        .withColumn("age_group", F.when(F.col("age").isNotNull(), sum((F.col("age") >= a).cast("int") for a in AGES)))
    )
    growth = size(F.col("later.score")) - size(F.col("first.score"))
    learned = known.where(F.col("later.fetched_at") < F.col("held_from")).withColumn("growth", growth)
    by_age = learned.groupBy("age_group").agg(F.median("growth").alias("own"), F.count("*").alias("n")).where(F.col("n") >= LEAST_OUTCOMES)
    overall = learned.agg(F.median("growth").alias("all"))
    expected = F.coalesce("own", "all", F.lit(0.0))
    return known.join(F.broadcast(by_age.drop("n")), "age_group", "left").join(F.broadcast(overall)).select(
        "hn_id", "first_seen", F.col("first.score").alias("start_score"), F.col("later.score").alias("outcome"),
        (F.col("first_seen") >= F.col("held_from")).alias("held_out"), F.expm1(size(F.col("first.score")) + expected).alias("forecast"),
    )

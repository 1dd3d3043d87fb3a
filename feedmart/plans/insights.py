"""What the stored and landed records tell beyond the reports: odd hours, commits, topics, and what each column holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import is_blank_unicode, iso_text_to_utc, missing_text
from feedmart.plans.models import stg_github_events, stg_hn_stories
from feedmart.session import shared_dir
from feedmart.sources.warehouse import Warehouse


def activity_anomalies(events: DataFrame, factor: float = 3) -> DataFrame:
    """Hours in which an event type was stored far more or less often than in the same hour of the last seven days.

    Usual is the median of these seven, hours without events included; far is
    more than ``factor`` times its square root. All later steps work on one
    row per event type and hour, however many events there are.
    """
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz")
    counts = events.where("created_at IS NOT NULL").groupBy("event_type", hour.alias("hour")).agg(F.count("*").alias("events"))
    week = F.expr("interval 7 days")
    span = counts.groupBy("event_type").agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    every = Window.partitionBy()  # a row per event type
    grid = span.select("event_type", F.min("a").over(every).alias("first"), F.max("b").over(every).alias("last")).withColumn(
        "hour", F.explode(F.sequence("first", "last", F.expr("interval 1 hour")))
    )
    days = Window.partitionBy("event_type", F.hour("hour")).orderBy("hour").rowsBetween(-7, -1)
    known = grid.join(counts, ["event_type", "hour"], "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    judged = known.withColumn("expected", F.get(F.sort_array(F.collect_list("events").over(days)), F.lit(3))).where(F.col("hour") >= F.col("first") + week)
    off = F.col("events") - F.col("expected")
    return judged.where(off * off > factor * factor * F.greatest("expected", F.lit(1))).select(
        "event_type", "hour", "events", "expected", F.when(off > 0, "high").otherwise("low").alias("direction")
    )


def pushed_commits(feed: DataFrame) -> DataFrame:
    """Every commit that landed push events carry, once, with how many events carry it.

    Its details come from the earliest record with a repository name, else the
    earliest. Payloads that aren't valid JSON objects carry none.
    """
    text = lambda of, path: F.when(
        F.schema_of_variant(F.variant_get(of, path, "variant")) == "STRING", F.variant_get(of, path, "string")
    )
    pushes = feed.where((F.col("type") == "PushEvent") & ~missing_text(F.col("id"))).withColumn("parsed", F.try_parse_json("payload"))
    commits = pushes.select(
        "id", "seq", F.col("repo.name").alias("repo_name"), "created_at",
        F.posexplode(F.try_variant_get("parsed", "$.commits", "array<variant>")).alias("at", "commit"),
    ).select("*", text(F.col("commit"), "$.sha").alias("sha"))
    details = F.struct(
        "repo_name", text(F.col("commit"), "$.author.name").alias("author_name"), text(F.col("commit"), "$.message").alias("message"),
        F.col("id").alias("event_id"), "created_at",
    )
    earliest = F.struct(F.col("repo_name").isNull(), "seq", "at")
    return (
        commits.where("sha <> ''").groupBy("sha")
        .agg(F.min_by(details, earliest).alias("d"), F.count_distinct("id").alias("pushes"))
        .select("sha", "d.repo_name", "d.author_name", "d.message", "d.event_id", iso_text_to_utc(F.col("d.created_at")).alias("pushed_at"), "pushes")
    )


def store_commits(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Bring the commit table up to date with the landed push events, and return it."""
    shared_dir(warehouse.spark)
    found = pushed_commits(feed).checkpoint()
    stored = warehouse.table("github_commits")
    warehouse.merge("github_commits", found.join(stored, ["sha", "pushes"], "left_anti"))  # new ones, and those pushed again
    return warehouse.table("github_commits")


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank texts, distinct values (within 5%), least and greatest value, longest text.

    All columns are profiled in one pass.
    """

    def profile(column: str, type: str) -> Column:
        value, is_text = F.col(column), type == "string"
        return F.struct(
            F.lit(column).alias("column_name"), F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(value.isNotNull() & is_blank_unicode(value)) if is_text else F.lit(0)).cast("bigint").alias("blanks"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)), F.lit(0)).alias("distinct_values"),
            F.min(column).cast("string").alias("min_value"), F.max(column).cast("string").alias("max_value"),
            (F.max(F.length(column)) if is_text else F.lit(None)).cast("int").alias("max_length"),
        )

    profiles = table.agg(F.array(*[profile(c, t) for c, t in table.dtypes]).alias("columns"))
    return profiles.select(F.lit(name).alias("table_name"), F.explode("columns").alias("c")).select("table_name", "c.*")


def words_of(text: Column) -> Column:
    """The distinct words of a text: runs of letters, marks and digits with at least one letter, in lower case."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.filter(runs, lambda w: w.rlike(r"\p{L}")))


def shared_topics(events: DataFrame, stories: DataFrame) -> DataFrame:
    """Words that story titles and repository names share, with each day's stories, events, repositories and people.

    Events are counted per day, repository and actor before their names are
    split, so a busy repository's name is split once for each of its people.
    """
    told = stg_hn_stories(stories).where("time_posted IS NOT NULL").select(
        F.to_date("time_posted").alias("day"), F.explode(words_of(F.col("title"))).alias("topic")
    ).groupBy("topic", "day").agg(F.count("*").alias("stories"))
    active = (
        stg_github_events(events).where("created_at IS NOT NULL")
        .groupBy(F.to_date("created_at").alias("day"), "repo_name", "repo_short_name", "actor_login").agg(F.count("*").alias("n"))
        .withColumn("topic", F.explode(words_of(F.col("repo_short_name"))))
    )
    done = active.join(told.select("topic").distinct(), "topic", "left_semi").groupBy("topic", "day").agg(
        F.sum("n").alias("events"), F.count_distinct("repo_name").alias("repos"), F.count_distinct("actor_login").alias("people")
    )
    told = told.join(active.select("topic").distinct(), "topic", "left_semi")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return told.join(done, ["topic", "day"], "full").select("topic", "day", *[number(c) for c in ("stories", "events", "repos", "people")])

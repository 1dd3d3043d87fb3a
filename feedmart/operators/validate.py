"""Record validation: verdicts, clean rows, counts and messages.

Records are judged in arrival order (``seq``) within a batch. An id is marked
seen before its other fields are checked, so when the first copy of an id is
invalid its later copies are duplicates and the id yields no row. "Missing"
follows the loaders' rules: an event id is missing when NULL or '' (the text
'0' is a real id); a story id when NULL or 0.

Only the first copy of each id matters, so the verdicts come from a
``row_number() = 1`` window per (batch, id), which Spark plans as a
per-partition group limit before the shuffle. Records without an id are
judged outside the window, so they never pile into one partition. The
counts are aggregates over the same frames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import (
    compact_json,
    epoch_to_utc,
    is_blank_unicode,
    iso_text_to_utc,
    missing_text,
    spaced_json_size,
    strip_unicode,
)

EVENT_SOURCE = "github_events"
STORY_SOURCE = "hn_stories"


def dedup_first(rows: DataFrame, key: str | Sequence[str], order: str | Sequence[str] = "seq") -> DataFrame:
    """Keep the first row of each key in arrival order.

    Unlike ``dropDuplicates``, whose survivor is arbitrary, the survivor is
    the row with the lowest ``order``; rows sharing it are identical copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in orders])
    return rows.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def dedup_first_events(feed: DataFrame) -> DataFrame:
    """The first arrival of each non-missing event id in a landed event feed."""
    return dedup_first(feed.where(~missing_text(F.col("id"))), "id")


# ---------------------------------------------------------------- events


def _event_id_missing() -> Column:
    return missing_text(F.col("id"))


def _first_events(raw: DataFrame, batch: Sequence[str], order: str) -> DataFrame:
    """First copy of each id per batch, flagged when its type is missing."""
    firsts = dedup_first(raw.where(~_event_id_missing()), [*batch, "id"], order)
    return firsts.withColumn("_bad", missing_text(F.col("type")))


def _typed_events(firsts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """First copies as rows of the event table.

    The payload is rendered once into its own column; its size is then
    derived from that text, so the JSON is parsed once per record.
    """
    return firsts.withColumn("_compact", compact_json(F.col("payload"))).select(
        *keep,
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.coalesce(F.col("public"), F.lit(True)).alias("public"),
        iso_text_to_utc(F.col("created_at")).alias("created_at"),
        spaced_json_size(F.col("_compact")).alias("payload_size"),
    )


def validate_events(raw: DataFrame, batch: Sequence[str] = (), order: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Valid events of raw event records, one row per kept id (per batch).

    ``raw`` has the landed record columns (id, type, actor, repo, public,
    created_at, payload) and an arrival-order column ``order``. ``batch``
    names columns that split the input into separately validated batches,
    such as ``poll_id``; ``keep`` names input columns carried to the output.
    """
    return _typed_events(_first_events(raw, batch, order).where(~F.col("_bad")), keep)


def judge_events(raw: DataFrame, batch: Sequence[str] = (), order: str | Sequence[str] = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """As ``validate_events``, with the first copies that are not ``valid`` kept and marked."""
    return _typed_events(_first_events(raw, batch, order).withColumn("valid", ~F.col("_bad")), [*keep, "valid"])


def _report(raw: DataFrame, firsts: DataFrame, id_missing: Column, source: str, batch: Sequence[str]) -> DataFrame:
    """total / valid / invalid / duplicates_removed from two aggregates."""
    inputs = raw.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(id_missing).alias("_no_id")
    )
    judged = firsts.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("_firsts"), F.count_if(F.col("_bad")).alias("_bad_firsts")
    )
    if batch:
        both = inputs.join(judged, list(batch), "left")
    else:
        both = inputs.crossJoin(judged)
    firsts_n = F.coalesce(F.col("_firsts"), F.lit(0))
    bad_n = F.coalesce(F.col("_bad_firsts"), F.lit(0))
    return both.select(
        *batch,
        F.lit(source).alias("source"),
        F.col("total").cast("bigint").alias("total"),
        (firsts_n - bad_n).cast("bigint").alias("valid"),
        (F.col("_no_id") + bad_n).cast("bigint").alias("invalid"),
        (F.col("total") - F.col("_no_id") - firsts_n).cast("bigint").alias("duplicates_removed"),
    )


def event_validation_report(raw: DataFrame, batch: Sequence[str] = (), order: str = "seq") -> DataFrame:
    """Counts of one validation run (per batch when ``batch`` is given)."""
    return _report(raw, _first_events(raw, batch, order), _event_id_missing(), EVENT_SOURCE, batch)


def event_validation_issues(raw: DataFrame, order: str = "seq") -> DataFrame:
    """Messages of invalid event records, with their arrival order."""
    no_id = raw.where(_event_id_missing()).select(
        F.lit(EVENT_SOURCE).alias("source"), F.col(order).alias("seq"), F.lit("Missing event id").alias("message")
    )
    no_type = _first_events(raw, (), order).where(F.col("_bad")).select(
        F.lit(EVENT_SOURCE).alias("source"),
        F.col(order).alias("seq"),
        F.concat(F.lit("Missing event_type for id="), F.col("id")).alias("message"),
    )
    return no_id.unionByName(no_type)


# ---------------------------------------------------------------- stories


def _story_id_missing() -> Column:
    return F.col("id").isNull() | (F.col("id") == F.lit(0))


def _first_stories(raw: DataFrame, batch: Sequence[str], order: str) -> DataFrame:
    firsts = dedup_first(raw.where(~_story_id_missing()), [*batch, "id"], order)
    return firsts.withColumn("_bad", is_blank_unicode(F.col("title")))


def _typed_stories(firsts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """First copies as rows of the story table, with defaults."""
    return firsts.select(
        *keep,
        F.col("id").alias("hn_id"),
        strip_unicode(F.col("title")).alias("title"),
        F.col("url"),
        F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score"),
        F.col("by").alias("author"),
        F.coalesce(F.col("descendants"), F.lit(0)).cast("int").alias("comment_count"),
        F.coalesce(F.col("type"), F.lit("story")).alias("story_type"),
        epoch_to_utc(F.col("time")).alias("time_posted"),
    )


def validate_stories(raw: DataFrame, batch: Sequence[str] = (), order: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Valid stories of raw story records, one row per kept id (per batch).

    ``raw`` has the story record columns (id, title, url, score, by,
    descendants, type, time). Job and poll records are not filtered here.
    """
    return _typed_stories(_first_stories(raw, batch, order).where(~F.col("_bad")), keep)


def judge_stories(raw: DataFrame, batch: Sequence[str] = (), order: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """As ``validate_stories``, with the first copies that are not ``valid`` kept and marked."""
    return _typed_stories(_first_stories(raw, batch, order).withColumn("valid", ~F.col("_bad")), [*keep, "valid"])


def story_validation_report(raw: DataFrame, batch: Sequence[str] = (), order: str = "seq") -> DataFrame:
    """Counts of one story validation run (per batch when ``batch`` is given)."""
    return _report(raw, _first_stories(raw, batch, order), _story_id_missing(), STORY_SOURCE, batch)


def story_validation_issues(raw: DataFrame, order: str = "seq") -> DataFrame:
    """Messages of invalid story records; a story without an id has none."""
    return _first_stories(raw, (), order).where(F.col("_bad")).select(
        F.lit(STORY_SOURCE).alias("source"),
        F.col(order).alias("seq"),
        F.concat(F.lit("Empty title for id="), F.col("id").cast("string")).alias("message"),
    )


def validation_report(event_feed: DataFrame, story_feed: DataFrame) -> DataFrame:
    """One row of counts per source, each feed validated as one batch."""
    return event_validation_report(event_feed).unionByName(story_validation_report(story_feed))


def validation_issues(event_feed: DataFrame, story_feed: DataFrame) -> DataFrame:
    """Messages of both sources' invalid records."""
    return event_validation_issues(event_feed).unionByName(story_validation_issues(story_feed))

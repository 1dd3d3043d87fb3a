"""Readers of the landed API captures: event pages, story rankings and items.

The HTTP polling itself is outside Spark; what lands is one row per response
(event pages, rankings) or per lookup (items). These readers turn whole
tables of landed responses, from any number of polls, into raw records.
Bodies are parsed with explicit schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.functions import epoch_to_utc, missing_text
from feedmart.operators.validate import dedup_first
from feedmart.schemas import HN_ITEM, PAGE_EVENT, as_text

STORY_TYPES = ("story", "ask", "show")


def _parsed(text: Column, schema: StructType) -> Column:
    """A JSON object with the schema's fields; a value that can't be of its field's type is NULL, others stay."""
    return F.from_json(text, as_text(schema)).try_cast(schema)


def read_event_pages(pages: DataFrame, max_pages: int = 3) -> DataFrame:
    """Raw event records of every landed poll of event pages.

    Each poll reads pages 1..``max_pages`` in order and stops before the
    first page that is missing, not a 200, has no body, or whose body is not
    a non-empty JSON array; later pages are ignored even when good. Elements
    that are not objects and events without an id are dropped, and of events sharing an id within a poll the
    one with the lowest (page, position) is kept.

    The stop rule needs only a per-page flag, so the flags are reduced to
    one row per poll (its first bad page) and joined back; the page bodies
    themselves are never shuffled for it.
    """
    in_range = F.col("page").between(1, max_pages)
    good = (
        (F.col("status") == 200)
        & F.col("body").isNotNull()
        & (F.coalesce(F.json_array_length("body"), F.lit(0)) > 0)
    )
    good_pages = pages.where(in_range).groupBy("poll_id").agg(
        F.collect_set(F.when(good, F.col("page"))).alias("_good")
    )
    first_bad = good_pages.select(
        "poll_id",
        F.array_min(
            F.filter(F.sequence(F.lit(1), F.lit(max_pages + 1)), lambda p: ~F.array_contains(F.col("_good"), p))
        ).alias("_stop"),
    )
    read = pages.where(in_range).join(first_bad, "poll_id").where(F.col("page") < F.col("_stop"))
    # Both an object and a string that holds one's text come out as text here; only an object has a field.
    # Pages without any string that begins with a brace need no second look, and bodies aren't copied to each event.
    named = F.expr("transform(sequence(0, json_array_length(body) - 1), i -> get_json_object(body, concat('$[', i, '].id')) IS NOT NULL)")
    brace = F.contains("body", F.lit('"{')) | F.contains("body", F.lit('"\\u007'))  # as it is, or escaped
    read = read.withColumn("_objects", F.when(brace, named))
    events = read.select(
        "poll_id",
        "page",
        "_objects",
        F.posexplode(F.from_json("body", "array<string>")).alias("position", "text"),
    ).where(F.col("text").startswith("{") & F.coalesce(F.get("_objects", F.col("position")), F.lit(True))).select(
        "poll_id", "page", "position", _parsed(F.col("text"), PAGE_EVENT).alias("e")
    ).select(
        "poll_id",
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("id"),
        F.col("e.type").alias("type"),
        F.col("e.actor").alias("actor"),
        F.col("e.repo").alias("repo"),
        F.col("e.public").alias("public"),
        F.col("e.created_at").alias("created_at"),
        F.col("e.payload").alias("payload"),
    )
    return dedup_first(events.where(~missing_text(F.col("id"))), ["poll_id", "id"], ["page", "position"])


def select_top_stories(rankings: DataFrame, items: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` real stories, asks or shows of every landed ranking.

    Ids at ranks 1..2*``limit`` are looked up among the same poll's items;
    ids without a row, with a NULL, JSON null or non-object body, another
    type, or an absent or empty title are skipped. Deleted items carry no
    title and so drop; dead ones stay. ``rank`` is the 1-based position in
    the ranking; ``time_posted`` is ``time`` as UTC, NULL for 0.
    """
    ranked = rankings.select(
        "poll_id", F.posexplode(F.slice("ids", 1, 2 * limit)).alias("_pos", "item_id")
    ).select("poll_id", (F.col("_pos") + 1).cast("int").alias("rank"), "item_id")
    parsed = items.where(F.col("body").rlike(r"^[ \t\r\n]*\{")).select(
        "poll_id", "item_id", _parsed(F.col("body"), HN_ITEM).alias("it")
    )
    found = ranked.join(parsed, ["poll_id", "item_id"], "inner").where(
        F.col("it.type").isin(*STORY_TYPES) & ~missing_text(F.col("it.title"))
    )
    w = Window.partitionBy("poll_id").orderBy("rank")
    kept = found.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    return kept.select(
        "poll_id",
        "rank",
        F.col("it.id").alias("id"),
        F.col("it.title").alias("title"),
        F.col("it.url").alias("url"),
        F.col("it.score").alias("score"),
        F.col("it.by").alias("by"),
        F.col("it.descendants").alias("descendants"),
        F.col("it.type").alias("type"),
        F.col("it.time").alias("time"),
        epoch_to_utc(F.col("it.time")).alias("time_posted"),
    )

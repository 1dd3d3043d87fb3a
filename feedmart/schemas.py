"""Explicit schemas of the landed captures and the stored tables.

Readers never infer a schema: landed files and stored tables are read with
these, so a malformed file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACTOR = _schema(("id", LongType()), ("login", StringType()))
REPO = _schema(("id", LongType()), ("name", StringType()))

# Landed captures, as the readers receive them.
GH_EVENT_FEED = _schema(
    ("seq", LongType()),
    ("poll_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("id", StringType()),
    ("type", StringType()),
    ("actor", ACTOR),
    ("repo", REPO),
    ("public", BooleanType()),
    ("created_at", StringType()),
    ("payload", StringType()),
)
GH_EVENT_PAGES = _schema(
    ("poll_id", LongType()),
    ("page", IntegerType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)
HN_RANKINGS = _schema(
    ("poll_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("ids", ArrayType(LongType())),
)
HN_ITEMS = _schema(
    ("poll_id", LongType()),
    ("item_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)
HN_STORY_FEED = _schema(
    ("seq", LongType()),
    ("poll_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("id", LongType()),
    ("title", StringType()),
    ("url", StringType()),
    ("score", IntegerType()),
    ("by", StringType()),
    ("descendants", IntegerType()),
    ("type", StringType()),
    ("time", LongType()),
)

# One event object inside a landed page body. The payload object is kept as
# its JSON text; only its size is ever stored.
PAGE_EVENT = _schema(
    ("id", StringType()),
    ("type", StringType()),
    ("actor", ACTOR),
    ("repo", REPO),
    ("public", BooleanType()),
    ("created_at", StringType()),
    ("payload", StringType()),
)

# One item object inside a landed item lookup.
HN_ITEM = _schema(
    ("by", StringType()),
    ("id", LongType()),
    ("descendants", IntegerType()),
    ("score", IntegerType()),
    ("time", LongType()),
    ("title", StringType()),
    ("type", StringType()),
    ("url", StringType()),
    ("deleted", BooleanType()),
    ("dead", BooleanType()),
)


def as_text(schema: StructType) -> StructType:
    """The schema with every plain field as text, to parse JSON that quotes some numbers; ``try_cast`` gives the types."""
    return StructType([
        StructField(f.name, as_text(f.dataType) if isinstance(f.dataType, StructType) else StringType(), True) for f in schema
    ])


# Stored tables kept by the loaders.
GITHUB_EVENTS_RAW = _schema(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("actor_id", LongType()),
    ("actor_login", StringType()),
    ("repo_id", LongType()),
    ("repo_name", StringType()),
    ("public", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("payload_size", IntegerType()),
    ("ingested_at", TimestampNTZType()),
)
GITHUB_REPOS_RAW = _schema(
    ("repo_id", LongType()),
    ("repo_name", StringType()),
    ("owner", StringType()),
    ("language", StringType()),
    ("stars", IntegerType()),
    ("forks", IntegerType()),
    ("open_issues", IntegerType()),
    ("description", StringType()),
    ("html_url", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)
HN_STORIES_RAW = _schema(
    ("hn_id", LongType()),
    ("title", StringType()),
    ("url", StringType()),
    ("score", IntegerType()),
    ("author", StringType()),
    ("comment_count", IntegerType()),
    ("story_type", StringType()),
    ("time_posted", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)
INGESTION_LOG = _schema(
    ("id", LongType()),
    ("pipeline", StringType()),
    ("source", StringType()),
    ("records_fetched", IntegerType()),
    ("records_inserted", IntegerType()),
    ("records_skipped", IntegerType()),
    ("status", StringType()),
    ("error_message", StringType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
)

# What streamed records said, kept beside the stored tables: one row per poll
# and id of a micro-batch. A story stored before its first sighting is noted
# with the poll BEFORE_POLLS.
BEFORE_POLLS = -(2**63)
GITHUB_EVENT_SIGHTINGS = _schema(("poll_id", LongType()), ("seq", LongType()), ("event_id", StringType()))
HN_STORY_SIGHTINGS = StructType([
    *_schema(("poll_id", LongType()), ("seq", LongType()), ("valid", BooleanType())).fields,
    *[f for f in HN_STORIES_RAW.fields if f.name != "ingested_at"],
])

# The live list of busy repositories: events per hour, repository and actor of
# each micro-batch, and the list made from them.
REPO_HOURS = _schema(("hour", TimestampNTZType()), ("repo_name", StringType()), ("actor_login", StringType()), ("events", LongType()))
LIVE_TRENDING_REPOS = _schema(
    ("hour", TimestampNTZType()), ("rank", IntegerType()), ("repo_name", StringType()), ("events", LongType()), ("people", LongType())
)

GITHUB_COMMITS = _schema(
    ("sha", StringType()), ("repo_name", StringType()), ("author_name", StringType()), ("message", StringType()),
    ("event_id", StringType()), ("pushed_at", TimestampNTZType()), ("pushes", LongType()),
)

TABLES: dict[str, StructType] = {
    "gh_event_feed": GH_EVENT_FEED,
    "gh_event_pages": GH_EVENT_PAGES,
    "hn_rankings": HN_RANKINGS,
    "hn_items": HN_ITEMS,
    "hn_story_feed": HN_STORY_FEED,
    "github_events_raw": GITHUB_EVENTS_RAW,
    "github_repos_raw": GITHUB_REPOS_RAW,
    "hn_stories_raw": HN_STORIES_RAW,
    "ingestion_log": INGESTION_LOG,
    "github_event_sightings": GITHUB_EVENT_SIGHTINGS,
    "hn_story_sightings": HN_STORY_SIGHTINGS,
    "github_commits": GITHUB_COMMITS,
    "repo_hours": REPO_HOURS,
    "live_trending_repos": LIVE_TRENDING_REPOS,
}

# Table rules of the stored tables: character limits and required columns.
# Values are the column definitions of the stored tables.
EVENT_LENGTH_LIMITS = {"event_id": 64, "event_type": 64, "actor_login": 255, "repo_name": 512}
STORY_LENGTH_LIMITS = {"author": 255, "story_type": 32}
EVENT_REQUIRED = ("event_id", "event_type")
STORY_REQUIRED = ("hn_id", "title")

TABLE_RULES = {
    "github_events_raw": (EVENT_REQUIRED, EVENT_LENGTH_LIMITS),
    "hn_stories_raw": (STORY_REQUIRED, STORY_LENGTH_LIMITS),
}

# Audit labels written to the run log: (pipeline, source).
EVENT_LOADER = ("github_events", "github_api")
STORY_LOADER = ("hn_stories", "hackernews_api")

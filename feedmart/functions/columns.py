"""Scalar column expressions.

Everything here builds a JVM-side ``Column``; nothing runs per row in Python,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- text


def missing_text(col: Column) -> Column:
    """True when a text field is absent: NULL or the empty string."""
    return col.isNull() | (col == F.lit(""))


# Leading and trailing white space as Python's str.strip() sees it: the
# Unicode White_Space characters plus the four separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner text."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank_unicode(col: Column) -> Column:
    """True for NULL or text that is empty once Unicode white space is stripped."""
    return col.isNull() | (strip_unicode(col) == F.lit(""))


def repo_owner(repo_name: Column) -> Column:
    """Text before the first '/', the whole name without one; NULL stays NULL."""
    return F.split_part(repo_name, F.lit("/"), F.lit(1))


def repo_short_name(repo_name: Column) -> Column:
    """Text between the first and second '/', '' without a slash."""
    return F.split_part(repo_name, F.lit("/"), F.lit(2))


def domain_of(url: Column) -> Column:
    """Link domain of a story url.

    NULL or '' gives 'self'. Otherwise every 'https://' and then every
    'http://' is removed, wherever it occurs, and the text before the first
    '/' is kept, so case, 'www.', port, user info and a query string without
    a path stay in the domain.
    """
    bare = F.replace(F.replace(url, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    return F.when(missing_text(url), F.lit("self")).otherwise(F.split_part(bare, F.lit("/"), F.lit(1)))


def regex_search(columns: Sequence[Column], q: str, regex: bool = True) -> Column:
    """Case-insensitive search of ``q`` in any of ``columns``.

    ``q`` is a Java regular expression found anywhere in the text; case is
    folded for non-ASCII letters too. NULL text never matches and an empty
    ``q`` matches every row. With ``regex=False`` the text is matched
    literally. A malformed pattern fails the query.
    """
    if q == "":
        return F.lit(True)
    body = q if regex else "\\Q" + q.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    pattern = "(?iu)" + body
    matched = F.lit(False)
    for col in columns:
        matched = matched | F.coalesce(col.rlike(pattern), F.lit(False))
    return matched


# ---------------------------------------------------------------- time

# The ISO-8601 shapes accepted for event times: a date, optionally 'T' or a
# space and HH:MM:SS with an optional fraction, optionally 'Z' or +-HH:MM.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$(?![\s\S])"


def iso_text_to_utc(text: Column) -> Column:
    """ISO-8601 text to a zone-less UTC timestamp; other text gives NULL.

    The shape guard comes first because the lenient timestamp parser would
    also accept fragments such as a bare year.
    """
    parsed = F.try_to_timestamp(text).cast("timestamp_ntz")
    return F.when(text.rlike(ISO_SHAPE), parsed)


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds to a zone-less UTC timestamp; NULL, 0 or a year outside 1 to 9999 gives NULL."""
    valid = seconds.between(-62_135_596_800, 253_402_300_799) & (seconds != 0)
    return F.when(valid, F.timestamp_seconds(seconds)).cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day, as a zone-less timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, as a zone-less timestamp."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, fractional and signed; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


# ---------------------------------------------------------------- scoring

# Score tiers as (inclusive lower bound, label), highest first; scores below
# the last bound and NULL scores take the default label.
FIVE_TIERS = ([(500, "Viral"), (200, "Trending"), (100, "Popular"), (50, "Good")], "Normal")
FOUR_TIERS = (
    [(500, "Viral (500+)"), (100, "Popular (100-499)"), (10, "Moderate (10-99)")],
    "Low (<10)",
)


def tier_of(score: Column, tiers: tuple[list[tuple[int, str]], str]) -> Column:
    """Label of the first tier whose lower bound the score reaches."""
    bounds, default = tiers
    expr = None
    for bound, label in bounds:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def insert_rate_pct(inserted: Column, fetched: Column) -> Column:
    """100 * inserted / fetched to one decimal, half away from zero.

    Computed in exact decimals, multiplying before dividing, so 23 of 80
    gives 28.8; NULL when fetched is 0 or NULL.
    """
    exact = (
        F.lit(100).cast("decimal(3,0)")
        * inserted.cast("decimal(12,0)")
        / F.nullif(fetched, F.lit(0)).cast("decimal(12,0)")
    )
    return F.round(exact, 1).cast("double")


def round_half_away(value: Column) -> Column:
    """Round to a whole number, halves away from zero, kept as a double."""
    return F.round(value, 0).cast("double")


# ---------------------------------------------------------------- JSON

# Escape sequences, then string literals. Removing the escapes first lets the
# literal pattern be a plain character class, which Java's regex engine
# matches iteratively however long the string is.
_ESCAPE = r"(?s)\\."
_STRING_LITERAL = r'"[^"]*"'


def compact_json(payload: Column) -> Column:
    """The JSON text re-rendered compactly (no spaces), NULL when it isn't one JSON value.

    Numbers keep their digits and repeated keys stay. The value is read as the
    only element of an array, so that text after it makes it invalid. A text
    that closes this array itself isn't valid as a field of an object.
    """
    listed = F.concat(F.lit("["), payload, F.lit("]"))
    compact = F.get_json_object(listed, "$")
    named = F.concat(F.lit('{"v":'), payload, F.lit("}"))
    alone = ~F.contains(payload, F.lit("]")) | F.get_json_object(named, "$.v").isNotNull()
    return F.when((F.json_array_length(listed) == 1) & alone, F.substr(compact, F.lit(2), F.length(compact) - 2))


# A compact rendering of numeric zero: 0, -0, 0.0, 0E+10 and the like.
_ZERO = r"^-?0+(\.0+)?([eE][+-]?[0-9]+)?$"
# A character beyond U+FFFF, which the rendering writes as two escapes.
_ESCAPED_PAIR = r"(?i)(?<!\\)((?:\\\\)*)\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2}"


def spaced_json_size(compact: Column) -> Column:
    """Characters of a compact JSON text rendered with ', ' and ': ' separators.

    Each ':' and ',' outside string literals gains the one space the spaced
    rendering adds. NULL and empty values ({}, [], '', 0, false, null) give
    2, the size of an empty object. Takes the compact text, so callers
    render it once and reuse it.
    """
    compact = F.regexp_replace(compact, _ESCAPED_PAIR, "$1_")
    empty = compact.isNull() | compact.isin("{}", "[]", '""', "false", "null") | compact.rlike(_ZERO)
    outside_strings = F.regexp_replace(F.regexp_replace(compact, _ESCAPE, ""), _STRING_LITERAL, "")
    separators = F.length(outside_strings) - F.length(F.translate(outside_strings, ":,", ""))
    return F.when(empty, F.lit(2)).otherwise(F.length(compact) + separators).cast("int")


def json_render_size(payload: Column) -> Column:
    """Characters of a JSON value rendered with ', ' and ': ' separators.

    The value is re-rendered compactly; see ``spaced_json_size``. NULL, empty or unparsable text gives 2.
    """
    return spaced_json_size(compact_json(payload))

"""Column expressions shared by the operators: text, time, scoring, JSON and ordering."""

from feedmart.functions.columns import (
    compact_json,
    json_render_size,
    spaced_json_size,
    day_start,
    domain_of,
    epoch_to_utc,
    hour_start,
    insert_rate_pct,
    iso_text_to_utc,
    is_blank_unicode,
    missing_text,
    regex_search,
    repo_owner,
    repo_short_name,
    round_half_away,
    safe_divide,
    seconds_between,
    strip_unicode,
    tier_of,
    FIVE_TIERS,
    FOUR_TIERS,
)

__all__ = [
    "compact_json",
    "json_render_size",
    "spaced_json_size",
    "day_start",
    "domain_of",
    "epoch_to_utc",
    "hour_start",
    "insert_rate_pct",
    "iso_text_to_utc",
    "is_blank_unicode",
    "missing_text",
    "regex_search",
    "repo_owner",
    "repo_short_name",
    "round_half_away",
    "safe_divide",
    "seconds_between",
    "strip_unicode",
    "tier_of",
    "FIVE_TIERS",
    "FOUR_TIERS",
]

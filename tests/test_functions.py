"""Column expressions against Python's own rules, on hand-made values and whole landed tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.functions import (
    domain_of,
    epoch_to_utc,
    insert_rate_pct,
    iso_text_to_utc,
    json_render_size,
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
from feedmart.sources.warehouse import read_input
from tests import brute


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize("root_name", ["odd_root", "medium_root"])
def test_payload_size_equals_python_rendering_on_every_payload(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = [r.n for r in read_input(spark, root, "gh_event_feed").select(json_render_size(F.col("payload")).alias("n"), "seq")
           .orderBy("seq", "n").collect()]
    feed = sorted(pq.read_table(f"{root}/gh_event_feed.parquet").to_pylist(), key=lambda r: r["seq"])
    want = sorted(((r["seq"], brute.payload_size(r["payload"])) for r in feed))
    assert got == [n for _, n in want]


def test_payload_size_edge_values(spark):
    # JSON texts made up for the test.
    values = [None, "", "{}", "[]", "0", "0.0", "false", "null", '""', "not json", '{"commits": []}',
              '{"a":1,"b":[1,2,{"c":"x,y:z"}]}', '{"t": "h\\u00e9 \\"q\\" \\n"}', '{"x": null, "y": true}', '"abc"', "5",
              "1],[2", '{"a":1}],[{"b":2}', '1},{"v":2', '[1] x', '{"a":[1]}', "[1] ", '"]"']
    got = [r.n for r in one_column(spark, values).select(json_render_size(F.col("v")).alias("n")).collect()]
    assert got == [brute.payload_size(v) for v in values]


def test_times_equal_python_parsing_on_every_landed_time(spark, odd_root):
    texts = sorted({r["created_at"] for r in brute.rows(odd_root, "gh_event_feed")}, key=str)
    got = [r.t for r in one_column(spark, texts).select(iso_text_to_utc(F.col("v")).alias("t")).collect()]
    assert got == [brute.parse_iso(t) for t in texts]


def test_epoch_times(spark):
    got = [r.t for r in one_column(spark, [None, 0, 1715539358], "bigint").select(epoch_to_utc(F.col("v")).alias("t")).collect()]
    assert got == [None, None, brute.epoch(1715539358)]


def test_title_strip_equals_python_strip_on_every_title(spark, odd_root):
    titles = [r["title"] for r in brute.rows(odd_root, "hn_story_feed") if r["title"] is not None]
    titles += ["\x1c a \x1f", " x　", " \t\n"]
    got = [r.s for r in one_column(spark, titles).select(strip_unicode(F.col("v")).alias("s")).collect()]
    assert got == [t.strip() for t in titles]


def test_repo_name_parts(spark):
    got = [(r.o, r.s) for r in one_column(spark, ["a/b", "a", "a/b/c", None, "a/"]).select(
        repo_owner(F.col("v")).alias("o"), repo_short_name(F.col("v")).alias("s")).collect()]
    assert got == [("a", "b"), ("a", ""), ("a", "b"), (None, None), ("a", "")]


def test_domains(spark):
    urls = [None, "", "https://www.a.example:80/x", "http://a.example?q=1", "ftp://a.example/x",
            "HTTPS://Up.example/x", "http://user@h.example/p", "https://x/https://y"]
    got = [r.d for r in one_column(spark, urls).select(domain_of(F.col("v")).alias("d")).collect()]
    assert got == ["self", "self", "www.a.example:80", "a.example?q=1", "ftp:", "HTTPS:", "user@h.example", "x"]


def test_tiers_are_inclusive_and_null_takes_the_lowest(spark):
    scores = [None, 9, 10, 49, 50, 99, 100, 199, 200, 499, 500]
    df = one_column(spark, scores, "int")
    five = [r.t for r in df.select(tier_of(F.col("v"), FIVE_TIERS).alias("t")).collect()]
    four = [r.t for r in df.select(tier_of(F.col("v"), FOUR_TIERS).alias("t")).collect()]
    assert five == ["Normal", "Normal", "Normal", "Normal", "Good", "Good", "Popular", "Popular", "Trending",
                    "Trending", "Viral"]
    assert four == ["Low (<10)", "Low (<10)", "Moderate (10-99)", "Moderate (10-99)", "Moderate (10-99)",
                    "Moderate (10-99)", "Popular (100-499)", "Popular (100-499)", "Popular (100-499)",
                    "Popular (100-499)", "Viral (500+)"]


def test_rates_and_rounding(spark):
    df = spark.createDataFrame([(23, 80), (0, 0), (1, 3), (None, 5)], "n int, d int")
    got = [(r.p, r.q) for r in df.select(insert_rate_pct(F.col("n"), F.col("d")).alias("p"),
                                           safe_divide(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [(28.8, 23 / 80), (None, None), (33.3, 1 / 3), (None, None)]
    halves = [r.x for r in one_column(spark, [2.5, -2.5, 0.5, 1.49], "double").select(round_half_away(F.col("v")).alias("x")).collect()]
    assert halves == [3.0, -3.0, 1.0, 1.0]


def test_seconds_between_is_signed_and_fractional(spark):
    df = spark.createDataFrame([("2024-05-01 00:00:01.5", "2024-05-01 00:00:00"), (None, "2024-05-01 00:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r.s for r in df.select(seconds_between(F.col("a"), F.col("b")).alias("s")).collect()] == [-1.5, None]


def test_json_size_keeps_digits_and_rejects_trailing_text(spark):
    texts = ['{"a":1.0}', '{"a":1,"a":22}', '{"a":' + "9" * 45 + "}", '{"a":1} x', '{"a":1},{"b":2}', '"abc"', "[ ]"]
    got = [r.n for r in one_column(spark, texts).select(json_render_size(F.col("v")).alias("n")).collect()]
    assert got == [10, 17, 52, 2, 2, 5, 2]

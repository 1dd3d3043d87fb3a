"""Data checks, mart refresh, mart-or-raw reads, SQL access, pages and ordering helpers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.functions.ordering import positions, rank_desc_nulls_first
from feedmart.operators import quality as q
from feedmart.plans import marts, pages
from feedmart.plans import reports as r
from feedmart.sources.repos import trending_repos
from feedmart.sources.sql import sql_query
from feedmart.sources.warehouse import Warehouse, read_input

CLOCK = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def test_checks_pass_on_clean_tables(spark, small_root):
    results = jobs.run_data_checks(spark, small_root)
    rows = results.collect()
    assert len(rows) == 24
    assert {r.check_kind for r in rows} == {"not_null", "unique"}
    assert all(r.passed for r in rows)
    q.assert_checks_pass(results)


def test_checks_catch_planted_faults(spark, small_root):
    tables = jobs._checked_tables(spark, small_root)
    events = tables["github_events_raw"]
    one = events.limit(1)
    tables["github_events_raw"] = events.unionByName(one).unionByName(one.withColumn("event_type", F.lit(None).cast("string")))
    tables["ingestion_log"] = tables["ingestion_log"].unionByName(
        tables["ingestion_log"].limit(1).withColumn("status", F.lit(None).cast("string")))
    results = {(r.table_name, r.column_name, r.check_kind): r.failures for r in q.run_data_checks(tables).collect()}
    assert results[("github_events_raw", "event_type", "not_null")] == 1
    assert results[("github_events_raw", "event_id", "unique")] == 1
    assert results[("ingestion_log", "status", "not_null")] == 1
    assert results[("ingestion_log", "id", "unique")] == 1
    repeated = q.check_unique(tables).where(F.col("table_name") == "github_events_raw").collect()
    assert [(x.value, x.occurrences) for x in repeated] == [(one.first().event_id, 3)]
    with pytest.raises(AssertionError):
        q.assert_checks_pass(q.run_data_checks(tables))


def test_refresh_replaces_marts(spark, small_root, scratch):
    wh = Warehouse(spark, scratch)
    for n in ("github_events_raw", "hn_stories_raw", "ingestion_log"):
        wh.seed(n, read_input(spark, small_root, n))
    first = {x.mart: x.row_count for x in marts.refresh_marts(wh).collect()}
    second = {x.mart: x.row_count for x in marts.refresh_marts(wh).collect()}
    assert first == second and set(first) == set(marts.MART_NAMES)
    built = jobs._all_marts(spark, small_root)
    assert first == {name: df.count() for name, df in built.items()}
    assert wh.table("mart_repo_leaderboard", schema=built["mart_repo_leaderboard"].schema).count() == first["mart_repo_leaderboard"]


def test_mart_or_raw_uses_each_path(spark, small_root, scratch):
    wh = Warehouse(spark, scratch)
    for n in ("github_events_raw", "hn_stories_raw", "ingestion_log"):
        wh.seed(n, read_input(spark, small_root, n))
    origin, raw = marts.read_mart_or_raw(wh, "mart_repo_leaderboard")
    assert origin == "raw"
    built = jobs._all_marts(spark, small_root)
    wh.replace("mart_repo_leaderboard", built["mart_repo_leaderboard"])
    origin, mart = marts.read_mart_or_raw(wh, "mart_repo_leaderboard")
    assert origin == "mart"
    assert mart.collect() == raw.collect()
    wh.replace("mart_run_health", built["mart_run_health"].limit(0))
    assert marts.read_mart_or_raw(wh, "mart_run_health")[0] == "raw"


def test_marts_or_raw_rows_are_the_same(spark, small_root, scratch):
    wh = Warehouse(spark, scratch, bases={n: f"{small_root}/{n}.parquet" for n in ("github_events_raw", "hn_stories_raw", "ingestion_log")})
    before = {(x.name, x.record) for x in marts.mart_or_raw_report(wh).where("origin = 'raw'").collect()}
    marts.refresh_marts(wh)
    assert {(x.name, x.record) for x in marts.mart_or_raw_report(wh).where("origin = 'mart'").collect()} == before


def test_a_failed_check_fails_the_run(spark, small_root, scratch):
    wh = Warehouse(spark, scratch, bases={n: f"{small_root}/{n}.parquet" for n in ("github_events_raw", "hn_stories_raw")})
    wh.ensure("ingestion_log")
    assert marts.checked_run(wh, CLOCK).where("passed").count() == 24
    assert [x.status for x in wh.table("ingestion_log").collect()] == ["success"]
    wh.append("github_events_raw", wh.table("github_events_raw").limit(1))  # a repeated event, made for the test
    assert marts.checked_run(wh, CLOCK).where("NOT passed").count() == 1
    (run,) = wh.table("ingestion_log").where("status = 'failed'").collect()
    assert "github_events_raw.event_id unique (1)" in run.error_message and run.records_fetched == 0


def test_sql_query_binds_parameters_and_raises(spark, small_root):
    tables = {"github_events_raw": read_input(spark, small_root, "github_events_raw")}
    out = sql_query(spark, tables, "select count(*) as n from github_events_raw where event_type = :t", {"t": "PushEvent"})
    want = tables["github_events_raw"].where("event_type = 'PushEvent'").count()
    assert out.first().n == want
    with pytest.raises(Exception):
        sql_query(spark, tables, "select no_such_column from github_events_raw").collect()


def test_rank_helper_equals_sql_rank(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 9, 9, 5, None, 7, 9, 1, 1])], "id int, v int")
    got = {x.id: x.r for x in rank_desc_nulls_first(df, "v", "r").collect()}
    want = {x.id: x.r for x in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("r")).collect()}
    assert got == want
    assert [got[i] for i in range(4)] == [1, 3, 3, 7]


def test_positions_number_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("score"), F.col("id").alias("k")).repartition(13)
    order = [F.col("score").desc(), F.col("k").asc()]
    got = {x.k: x.position for x in positions(df, order).collect()}
    want = {x.k: x.p for x in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_search_is_case_insensitive_and_regex(spark):
    stories = spark.createDataFrame(
        [(1, "ÑANDÚ rises", "x", 5), (2, "plain", "ñandú", 9), (3, "a.b", None, None), (4, None, None, 1)],
        "hn_id long, title string, author string, score int").selectExpr(
        "*", "cast(null as string) url", "0 comment_count", "'story' story_type", "cast(null as timestamp_ntz) time_posted")
    assert [x.hn_id for x in r.search_stories(stories, "ñandú").orderBy("position").collect()] == [2, 1]
    assert {x.hn_id for x in r.search_stories(stories, "a.b").collect()} == {3}
    assert {x.hn_id for x in r.search_stories(stories, "a.b", regex=False).collect()} == {3}
    assert r.search_stories(stories, "").count() == 4
    with pytest.raises(Exception):
        r.search_stories(stories, "(unclosed").collect()


def test_trending_repos_language_filter(spark, small_root):
    repos = read_input(spark, small_root, "github_repos_raw")
    lang = repos.where("stars > 100 and language is not null").first().language
    got = trending_repos(repos, language=lang.upper()).collect()
    assert got and all(x.language.lower() == lang.lower() for x in got)
    assert [x.rank for x in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("page", ["home_page_report", "github_page_report", "hn_page_report", "combined_page_report",
                                  "github_analytics_report", "hn_analytics_report"])
def test_pages_have_every_section(spark, small_root, page):
    df = getattr(jobs, page)(spark, small_root)
    rows = df.collect()
    sections = {x.section for x in rows}
    assert len(sections) >= 4
    for x in rows:
        json.loads(x.record)
    per_section = {}
    for x in rows:
        per_section.setdefault(x.section, []).append(x.position)
    for s, ps in per_section.items():
        assert sorted(ps) == list(range(1, len(ps) + 1)), s


def test_home_page_figures_equal_reports(spark, small_root):
    rows = [x for x in jobs.home_page_report(spark, small_root).collect() if x.section == "overview"]
    assert len(rows) == 1
    got = json.loads(rows[0].record)
    want = jobs.overview_kpis(spark, small_root).first()
    assert (got["events"], got["stories"], got["runs"]) == (want.events, want.stories, want.runs)

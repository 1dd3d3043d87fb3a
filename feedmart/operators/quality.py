"""Declared data checks: not-null and unique columns of tables and marts.

Each table is scanned once for all of its not-null checks (one aggregate of
``count_if`` columns); a unique check is an aggregate by the column's value.
Failures are counts or the repeated values, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks, as table -> columns.
NOT_NULL_CHECKS = {
    "github_events_raw": ["event_id", "event_type"],
    "hn_stories_raw": ["hn_id", "title"],
    "ingestion_log": ["id", "pipeline", "status"],
    "mart_github_summary": ["event_date", "event_type", "total_events"],
    "mart_hn_top_stories": ["hn_id", "title"],
    "mart_combined_activity": ["activity_date"],
    "mart_repo_leaderboard": ["repo_name", "total_events"],
    "mart_run_health": ["id", "pipeline", "status"],
}
UNIQUE_CHECKS = {
    "github_events_raw": ["event_id"],
    "hn_stories_raw": ["hn_id"],
    "ingestion_log": ["id"],
    "mart_hn_top_stories": ["hn_id"],
    "mart_repo_leaderboard": ["repo_name"],
    "mart_run_health": ["id"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: dict[str, DataFrame], checks: dict[str, list[str]] = NOT_NULL_CHECKS) -> DataFrame:
    """One row per check: table_name, column_name, failures (NULL rows)."""
    frames = []
    for table, columns in checks.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                              for c in columns])
                ).alias("v")
            ).select(F.lit(table).alias("table_name"), "v.column_name", "v.failures")
        )
    return _union(frames)


def check_unique(tables: dict[str, DataFrame], checks: dict[str, list[str]] = UNIQUE_CHECKS) -> DataFrame:
    """One row per repeated non-NULL value: table_name, column_name, value, occurrences."""
    frames = []
    for table, columns in checks.items():
        for c in columns:
            frames.append(
                tables[table]
                .where(F.col(c).isNotNull())
                .groupBy(F.col(c).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            )
    return _union(frames)


def run_data_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared checks, one row each, with failures and whether it passed."""
    not_null = check_not_null(tables).select(
        "table_name", "column_name", F.lit("not_null").alias("check_kind"), "failures"
    )
    repeated = check_unique(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("_n"))
    declared = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(t, c) for t, cols in UNIQUE_CHECKS.items() for c in cols], "table_name string, column_name string"
    )
    unique = declared.join(repeated, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.lit("unique").alias("check_kind"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("failures"),
    )
    both = not_null.unionByName(unique)
    return both.withColumn("passed", F.col("failures") == 0)


def failed_checks(results: DataFrame) -> str | None:
    """What failed, as one line; None when every check passed. Only failing checks reach the driver."""
    failing = results.where(~F.col("passed")).select("table_name", "column_name", "check_kind", "failures").collect()
    named = [f"{r.table_name}.{r.column_name} {r.check_kind} ({r.failures})" for r in failing]
    return "data checks failed: " + ", ".join(named) if named else None


def assert_checks_pass(results: DataFrame) -> None:
    """Raise an error when any check failed."""
    failed = failed_checks(results)
    if failed:
        raise AssertionError(failed)

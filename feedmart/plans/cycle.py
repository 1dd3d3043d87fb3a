"""One run of everything: load both sources, rebuild the marts, check all tables, and report how it went.

A stage that fails doesn't stop the later ones, which work on what is stored
by then; the job still ends as failed once all were tried.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators import quality
from feedmart.plans import marts
from feedmart.plans.ingest import run_all_loaders
from feedmart.session import shared_dir
from feedmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STORED = ("github_events_raw", "hn_stories_raw", "ingestion_log")


@dataclass
class CycleResult:
    """A row per table (rows, checks, failed checks), and what failed, by stage."""

    tables: DataFrame
    errors: dict[str, str] = field(default_factory=dict)


def _report(tables: dict[str, DataFrame], results: DataFrame) -> DataFrame:
    counts = None
    for name, rows in tables.items():
        part = rows.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    checks = results.groupBy("table_name").agg(F.count("*").alias("checks"), F.count_if(~F.col("passed")).alias("failed_checks"))
    return counts.join(checks, "table_name", "left").select(
        "table_name", "row_count", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("checks", "failed_checks")]
    )


def run_cycle(warehouse: Warehouse, pages: DataFrame, rankings: DataFrame, items: DataFrame, clock: dt.datetime,
              max_pages: int = 3, limit: int = 100) -> CycleResult:
    """Load, rebuild and check the whole warehouse once.

    The loaders keep out records that break the table rules. The caller ends
    the job as failed when there are ``errors``.
    """
    shared_dir(warehouse.spark)
    loaded = run_all_loaders(warehouse, pages, rankings, items, clock, max_pages, limit, guarded=True)
    errors = {name: result.error for name, result in loaded.results.items() if result.error}
    try:
        marts.refresh_marts(warehouse)
    except Exception as exc:
        log.exception("could not rebuild the marts")
        errors["marts"] = f"{type(exc).__name__}: {exc}"
    tables = {name: warehouse.table(name) for name in STORED}
    tables |= {name: warehouse.table(name, schema=rows.schema) for name, rows in marts.build_marts(*tables.values()).items()}
    results = quality.run_data_checks(tables).checkpoint()
    failed = quality.failed_checks(results)
    if failed:
        errors["checks"] = failed
    return CycleResult(_report(tables, results).checkpoint(), errors)

"""Parameterised SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller-supplied SQL with named parameters over ``tables``.

    Each table is registered as a temporary view under its name; parameters
    are bound by Spark (``:name`` markers), never pasted into the text.
    Errors are raised, not turned into empty results.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))

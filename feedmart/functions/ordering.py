"""Ranks and row positions over a whole table without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
That is fine after a LIMIT, but not over a full table, so the two helpers
for whole tables work from aggregates instead:

* ``rank_desc_nulls_first`` counts rows per distinct value, ranks that small
  table, and joins the ranks back;
* ``positions`` sorts with range partitioning, numbers rows inside each
  partition and adds the row counts of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import shared_dir


def rank_desc_nulls_first(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add SQL ``RANK()`` over all rows by ``column`` descending, NULL first.

    Equal values share a rank and the next rank skips: NULL, 9, 9, 5 rank
    1, 2, 2, 4. The rank of a value is 1 plus the number of rows ordered
    before it, taken from per-value counts; only the table of distinct
    values is ranked in one task, and it is joined back null-safely.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.col("_value").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "_value",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + F.lit(1)).cast("int").alias(name),
    )
    return df.join(ranks, df[column].eqNullSafe(ranks["_value"]), "left").drop("_value")


def top_positions(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1.

    The limit runs as a per-partition top-n before one small merge, so only
    ``n`` rows per partition ever move; the numbering window then sees at
    most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(name, *df.columns)


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row from 1 in ``order``, which must be a total order.

    The sort range-partitions the rows, so partition i holds only rows that
    come before those of partition i + 1. Rows are tagged with their
    partition and a per-partition counter, and the sorted, tagged rows are
    checkpointed so that a retried task cannot change the numbering. A
    table with one row per partition (its row count) then gives each
    partition's offset; it is broadcast, which is safe since its size is
    the partition count.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1)).cast("int").alias(name),
        *[F.col(c) for c in df.columns],
    )
    return numbered

"""Connected components of a large graph, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import new_workspace


#: Tasks for each core that write a stored table. Each works through its partitions one by one, so it needs no more memory.
WRITERS = 4


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written to the shared folder and read back.

    A checkpoint keeps the plan's size estimates, which joins multiply in each
    step of a loop; files have their real size. The tables of a graph have
    short rows, and to start a task and open a file for each of many small
    partitions would take longer than the work itself.
    """
    folder = new_workspace(table.sparkSession, label)
    table.coalesce(WRITERS * table.sparkSession.sparkContext.defaultParallelism).write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """Per ``a``, its smallest ``b``. Kept as a table, so that a join with it can split the rows of a node with many links."""
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "neighbours")


def _digest(links: DataFrame) -> tuple:
    """The number of links and a sum that changes with any of them."""
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (columns a, b) its component: the smallest node it is connected with.

    Each step links every node's larger neighbours to its smallest one, then
    its smaller neighbours (Kiveris et al., "Connected Components in MapReduce
    and Beyond"). That keeps components whole, never adds links beyond one per
    node pair at hand, and ends with every node linked to its component's
    smallest. A node's neighbours are never gathered: its smallest one comes
    from a pre-aggregated minimum and is joined back.
    """
    state = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = stored(state, "links")
    while True:
        low, before = _smallest_neighbours(state), _digest(state)
        smaller = low.withColumnRenamed("a", "b")
        state = stored(state.join(smaller, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct(), "links")
        # nothing is smaller than what nodes are linked to, and each has one link
        if _digest(state) == before and low.count() == before[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        low = _smallest_neighbours(state)
        others = state.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = stored(low.withColumnRenamed("low", "b").unionByName(others).distinct(), "links")

"""Comparing what landed with what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns of an event that are compared; payload sizes and load times aren't.
COMPARED = ("event_type", "actor_id", "actor_login", "repo_id", "repo_name", "public", "created_at")


def first_valid(valid: DataFrame) -> DataFrame:
    """Of validated events (one per poll and id), the one per id that a load into an empty table stores."""
    others = F.struct(*[c for c in valid.columns if c not in ("event_id", "poll_id")])
    return valid.groupBy("event_id").agg(F.min_by(others, "poll_id").alias("e")).select("event_id", "e.*")


def reconcile_events(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """What is wrong with the stored events, given the ``expected`` ones: event_id, column_name, problem.

    An event that isn't stored is 'missing'; a value is 'not_stored',
    'not_landed' or 'different'. Texts compare exactly, times in whole seconds.
    Stored events that nobody expects are no fault.
    """
    values = lambda df, side: df.select(
        "event_id", F.struct(*[F.date_trunc("second", c).alias(c) if c == "created_at" else F.col(c) for c in COMPARED]).alias(side)
    )
    problem = lambda name, text: F.struct(F.lit(name).alias("column_name"), F.lit(text).alias("problem"))

    def compare(column: str):
        landed, there = F.col(f"landed.{column}"), F.col(f"there.{column}")
        return (
            F.when(landed.eqNullSafe(there), None)
            .when(there.isNull(), problem(column, "not_stored"))
            .when(landed.isNull(), problem(column, "not_landed"))
            .otherwise(problem(column, "different"))
        )

    faults = F.when(F.col("there").isNull(), F.array(problem("event_id", "missing"))).otherwise(
        F.array_compact(F.array(*[compare(c) for c in COMPARED]))
    )
    return (
        values(expected, "landed").join(values(stored, "there"), "event_id", "left")
        .select("event_id", F.explode(faults).alias("fault")).select("event_id", "fault.*")
    )

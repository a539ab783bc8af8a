"""Joins that give each row the last row of another table before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, at: str, since: str, ties: Sequence[str], slot: str = "1 hour") -> DataFrame:
    """``left`` with ``last``, the row of ``right`` with the greatest ``since`` not later than ``at``, or null.

    Of rows with one ``since`` the one with the greatest ``ties`` counts.  Time is cut into
    slots, so the rows are spread over many tasks without a key to join on.  A row looks
    for its match within its slot, and failing that takes the newest one of all slots
    before it.  Only these, one per slot, pass through a single window.
    """
    order = [since, *ties]
    match = F.struct(*order, *[c for c in right.columns if c not in order]).alias("last")
    found = right.where(F.col(since).isNotNull()).select(F.window(since, slot).start.alias("slot"), F.col(since).alias("time"), match)
    asked = left.select(F.window(at, slot).start.alias("slot"), F.col(at).alias("time"), F.struct(*left.columns).alias("row"))
    untimed = left.where(F.col(at).isNull())

    newest = found.groupBy("slot").agg(F.max("last").alias("last")).unionByName(asked.select("slot").distinct(), allowMissingColumns=True)
    slots = newest.groupBy("slot").agg(F.max("last").alias("last"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("slot").alias("of_slot"), F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    both = asked.unionByName(found, allowMissingColumns=True)
    # At one time matches go before the rows that look for them, the greatest last.
    until = Window.partitionBy("slot").orderBy("time", F.col("row").isNotNull(), "last").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("last", F.last("last", ignorenulls=True).over(until)).where(F.col("row").isNotNull())
    joined = within.join(slots, F.col("slot") == F.col("of_slot")).select("row.*", F.coalesce("last", "carried").alias("last"))
    return joined.unionByName(untimed, allowMissingColumns=True)

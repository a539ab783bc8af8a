"""Numbers for the rows of a table in a given order, without bringing them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.staging import staged

# Bits of ``monotonically_increasing_id`` that count the rows within a partition.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column | str], place: str) -> DataFrame:
    """``rows`` with ``place``, counting from 0 in the order given, over the whole table.

    The sorted table is written once; then a running sum over the row counts of its
    partitions, one small row each, places them all.  Rows that tie are numbered in any order.
    """
    ordered = staged(rows.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), place)
    part = F.shiftright(place, ROW_BITS)
    sizes = ordered.groupBy(part.alias("part_")).agg(F.count("*").alias("size_"))
    before = F.sum("size_").over(Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part_", F.coalesce(before, F.lit(0)).alias("before_"))
    within = F.col(place).bitwiseAND((1 << ROW_BITS) - 1)
    return ordered.join(F.broadcast(starts), part == F.col("part_")).select(*rows.columns, (F.col("before_") + within).alias(place))


def numbered_within(rows: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """``rows`` with ``group_no``, ``place`` and ``size``: the number of the group, the row's place in it, its row count.

    All count from 0.  Groups are numbered in ascending order, null first, and may be as
    large as the table: only row counts, one for each group and partition, come together.
    """
    ordered = staged(rows.orderBy(group, *order).withColumn("at_", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("at_", ROW_BITS)
    runs = ordered.groupBy(part.alias("part_"), F.col(group).alias("group_")).agg(F.min("at_").alias("first_"), F.count("*").alias("size_"))
    earlier = Window.partitionBy("group_").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "part_",
        "group_",
        (F.dense_rank().over(Window.orderBy("group_")) - 1).cast("long").alias("group_no"),
        (F.coalesce(F.sum("size_").over(earlier), F.lit(0)) - F.col("first_")).alias("shift_"),
        F.sum("size_").over(Window.partitionBy("group_")).alias("size"),
    )
    same = (part == F.col("part_")) & F.col(group).eqNullSafe(F.col("group_"))
    return ordered.join(starts, same).select(*rows.columns, "group_no", (F.col("at_") + F.col("shift_")).alias("place"), "size")

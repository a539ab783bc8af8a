"""Counting and partition inspection.

Everything here is a declarative aggregate, so Spark combines partial
results on the map side before the shuffle: a key with a third of all rows
still leaves each task only one partial row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)`` for each named DataFrame, counted by Spark.

    Each count is a global aggregate of its own table; the union of the
    one-row results is then tiny.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_profile(df: DataFrame) -> DataFrame:
    """``(partition_id, n_rows)`` for every non-empty partition of ``df``."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    With an order this plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own best ``n`` rows, so nothing is sorted globally.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """Concatenate DataFrames by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

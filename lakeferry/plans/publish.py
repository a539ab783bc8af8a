"""Stage, check, publish: a dataset reaches its target only when every check passes.

Checks are named boolean conditions that a *failing* row satisfies; one
aggregation over the staged copy counts the failing rows of every check.
The target is replaced only when all counts are zero, so bad data never
reaches readers of the target (a crash while publishing is not covered:
object-store overwrites are not atomic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.sinks.files import write_parquet
from lakeferry.sources.files import read_parquet


def count_failures(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """``(check, n_failed)`` for every named failing-row condition, in one pass."""
    wide = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").alias("n_failed")) for n in checks])))


def publish_if_passed(spark: SparkSession, staged: DataFrame, counts: DataFrame, checks_path: str, target: str) -> DataFrame:
    """Write the failure ``counts`` once, then replace ``target`` with ``staged`` only if all are zero."""
    write_parquet(counts.coalesce(1), checks_path)
    counts = read_parquet(spark, checks_path)
    if counts.where(F.col("n_failed") != 0).limit(1).count() == 0:
        write_parquet(staged, target)
    return counts


def publish_checked(spark: SparkSession, df: DataFrame, checks: dict[str, Column], staging: str, target: str) -> DataFrame:
    """Write ``df`` to ``staging``, count failing rows there, replace ``target`` only if none."""
    write_parquet(df, staging)
    staged = read_parquet(spark, staging)
    return publish_if_passed(spark, staged, count_failures(staged, checks), f"{staging}_checks", target)

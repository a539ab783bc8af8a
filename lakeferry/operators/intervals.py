"""Run intervals: tag rows with the scheduled interval that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.calendar import fixed_interval_start


def assign_daily_intervals(df: DataFrame, ts: str) -> DataFrame:
    """Add ``interval_start`` (local midnight) and ``interval_end`` (next midnight).

    ``ts`` is a local wall-clock ``timestamp_ntz``; a value exactly at
    midnight opens its own day's interval.  Rows with a null ``ts`` are left
    out, as they belong to no interval.
    """
    start = F.col(ts).cast("date").cast("timestamp_ntz")
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("interval_start", start)
        .withColumn("interval_end", F.timestamp_add("DAY", F.lit(1), F.col("interval_start")))
    )


def assign_fixed_intervals(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add half-open fixed-length intervals aligned to local midnight."""
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("interval_start", fixed_interval_start(F.col(ts), seconds))
        .withColumn("interval_end", F.timestamp_add("SECOND", F.lit(seconds), F.col("interval_start")))
    )

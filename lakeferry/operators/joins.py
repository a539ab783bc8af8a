"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a walk-in
account holding a third of all contracts (or the null keys, which never
match) would make one straggler task.  ``left_join`` finds such hot keys with
one partial aggregation, spreads their left rows over several salt buckets
and copies the few right rows of each hot key into every bucket.  The
hot-key table is bounded by construction (at most ``rows / hot_rows``
entries) and is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
BUCKETS = "__buckets"
HOT_KEY = "__hot_key"

# Left rows per task a hot key is split into; one salt bucket per this many rows.
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys (the null key included) with at least ``hot_rows`` rows, and their bucket count.

    Counting is a partial (map-side) aggregation, so even a key holding a
    third of the rows costs one small shuffle.  The result has at most
    ``count(df) / hot_rows`` rows, which bounds what is broadcast.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= hot_rows)
        .select(F.col(key).alias(HOT_KEY), F.ceil(F.col("__n") / hot_rows).cast("int").alias(BUCKETS))
    )


def clashing_columns(left: DataFrame, right: DataFrame, on: str) -> list[str]:
    """Column names present on both sides besides the join key."""
    return [c for c in left.columns if c in set(right.columns) and c != on]


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Left outer equi-join on one key column, output ``on, left..., right...``.

    Null and unmatched keys keep their left row with null right columns;
    repeated right keys multiply the left row.  With ``hot_rows`` set, each
    key with that many left rows -- the null key too, since its rows all
    hash alike -- is spread over ``ceil(rows / hot_rows)`` salt buckets by a
    hash of the whole row (deterministic, so a retried task rebuilds the same
    buckets), and the right rows of a hot key are copied into each bucket.
    The result is the same bag of rows either way.  Name clashes raise, since
    clashing columns cannot be selected or written.
    """
    clashes = clashing_columns(left, right, on)
    if clashes:
        raise ValueError(f"columns on both sides of the join: {clashes}; drop or rename them first")
    if hot_rows is None:
        return left.join(right, on, "left")

    hot = F.broadcast(hot_keys(left, on, hot_rows))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    salted_left = (
        left.join(hot, F.col(on).eqNullSafe(F.col(HOT_KEY)), "left")
        .withColumn(SALT, F.when(F.col(BUCKETS).isNotNull(), F.pmod(row_hash, F.col(BUCKETS))).otherwise(F.lit(0)))
        .drop(HOT_KEY, BUCKETS)
    )
    # The same null-safe lookup on both sides keeps the two uses of ``hot``
    # identical, so Spark computes the hot keys once and reuses the exchange.
    # (Right rows with a null key never match in the final join either way.)
    salted_right = (
        right.join(hot, F.col(on).eqNullSafe(F.col(HOT_KEY)), "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1)))
        .drop(HOT_KEY, BUCKETS)
    )
    joined = salted_left.join(salted_right, [on, SALT], "left")
    return joined.drop(SALT)

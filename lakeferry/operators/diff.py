"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys whose rows share a checksum.
RANGE_KEYS = 1024


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of a row; where its nulls are counts, since ``xxhash64`` passes over them."""
    return F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns))


def range_checksums(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Per range of ``width`` keys: row count and two combined row hashes, the same for any order of rows."""
    part = F.floor(F.col(key) / width).alias("range")
    sums = [F.bit_xor(_row_hash(rows.columns, seed)).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(part).agg(F.struct(F.count("*").alias("n"), *sums).alias("checksum"))


def table_diff(source: DataFrame, copy: DataFrame, key: str, width: int = RANGE_KEYS) -> DataFrame:
    """``(key, difference, changed_columns)`` for every key that isn't the same in both tables.

    ``difference`` is ``missing`` (only in ``source``), ``extra`` (only in ``copy``) or
    ``changed``; then ``changed_columns`` lists the columns that differ.  Null equals null,
    NaN equals NaN.  ``key`` is a whole number, never null and unique in each table.

    Both tables are first summed up by ranges of keys.  Only rows of ranges whose sums
    differ are matched one by one, so comparing tables that hardly differ moves few rows.
    """
    columns = [c for c in source.columns if c != key]
    copy = copy.select(*source.columns)
    sums = range_checksums(source, key, width).withColumnRenamed("checksum", "theirs")
    both = sums.join(range_checksums(copy, key, width), "range", "full")
    unequal = both.where(~F.col("theirs").eqNullSafe(F.col("checksum"))).select("range")

    def touched(rows: DataFrame, name: str) -> DataFrame:
        near = rows.withColumn("range", F.floor(F.col(key) / width)).join(unequal, "range", "left_semi")
        return near.select(key, F.struct(*columns).alias(name))

    pairs = touched(source, "new").join(touched(copy, "old"), key, "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")), F.lit(c)) for c in columns)))
    in_one = F.when(F.col("old").isNull(), F.lit("missing")).when(F.col("new").isNull(), F.lit("extra"))
    found = pairs.select(
        key, F.coalesce(in_one, F.lit("changed")).alias("difference"), F.when(in_one.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    )
    return found.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))

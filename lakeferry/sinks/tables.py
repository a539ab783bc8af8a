"""Catalog tables stored bucketed by a key.

A table bucketed by its key lets joins and anti-joins on that key read each
bucket in place: only the other side is shuffled to match, which matters when
a large table is merged with a small batch of changes again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as the catalog table ``table`` at ``path``, bucketed and sorted by ``key``."""
    (
        df.write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucket_count(spark: SparkSession, table: str) -> int | None:
    """The number of buckets of a catalog table, or None when it is not bucketed."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    return None

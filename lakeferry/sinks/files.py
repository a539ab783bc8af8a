"""File sinks.

Every writer replaces its target whole (``overwrite``) or only the partitions
it writes (dynamic partition overwrite), so a rerun after a failure leaves the
same contents as a single clean run.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.session import run_dir

INT96_REBASE_WRITE = "spark.sql.parquet.int96RebaseModeInWrite"
DATETIME_REBASE_WRITE = "spark.sql.parquet.datetimeRebaseModeInWrite"
OUTPUT_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
FILE_OPEN_COST = "spark.sql.files.openCostInBytes"
MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block and restore them after."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _epoch_ntz():
    """Midnight of 1970-01-01 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
# Column metadata marking a wall-clock timestamp stored as a UTC instant.
WALL_CLOCK = "lakeferry.wall_clock"


def _wall_clock_as_instant(df: DataFrame) -> DataFrame:
    """Wall-clock ``timestamp_ntz`` columns as instants whose UTC reading is the same.

    INT96 holds instants only; going through UTC keeps the conversion exact
    and independent of the session time zone.
    """
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "timestamp_ntz":
            micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(f.name))
            cols.append(F.timestamp_micros(micros).alias(f.name, metadata={WALL_CLOCK: True}))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, rebase: str | None = None) -> None:
    """Replace a staged Parquet dataset.

    ``rebase="LEGACY"`` stores timestamps as INT96 values in the hybrid
    Julian calendar, which older readers expect and which accepts very old
    values such as 1500-01-01.  The calendar settings apply to this write only.
    """
    if rebase is None:
        df.write.mode("overwrite").parquet(path)
        return
    df = _wall_clock_as_instant(df)
    spark = df.sparkSession
    settings = {
        INT96_REBASE_WRITE: rebase,
        DATETIME_REBASE_WRITE: rebase,
        OUTPUT_TIMESTAMP_TYPE: "INT96",
    }
    with session_conf(spark, settings):
        df.write.mode("overwrite").parquet(path)


def read_legacy_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written with the legacy calendar, rebasing on read.

    Columns written from wall-clock timestamps come back as ``timestamp_ntz``.
    """
    df = spark.read.option("int96RebaseMode", "LEGACY").option("datetimeRebaseMode", "LEGACY").parquet(path)
    cols = []
    for f in df.schema.fields:
        if f.metadata.get(WALL_CLOCK):
            cols.append(F.timestamp_add("MICROSECOND", F.unix_micros(F.col(f.name)), _epoch_ntz()).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace a delimited export with a header line in every part file."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` replacing only the partitions present in ``df``.

    Rows are grouped by partition first, so not every task writes a file for every
    partition; Spark splits the large ones again.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def land_json_by_key(docs: DataFrame, path: str, key: str, doc_col: str = "doc") -> None:
    """Store JSON texts under ``<path>/<key>=<value>/``, one per line.

    Only the keys present in ``docs`` are replaced (dynamic partition
    overwrite); documents of other keys stay in place.  Each key's folder holds
    exactly the documents given for it, written as UTF-8 JSON lines (in one
    file when the key's rows sit in one partition, as after an aggregation
    by key).
    """
    (
        docs.select(key, F.col(doc_col).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .text(path)
    )


def write_n_files(df: DataFrame, path: str, n: int) -> None:
    """Write ``df`` as exactly ``n`` Parquet data files (when it has >= n rows).

    Rows are spread round-robin, so each output file gets an even share; unlike
    ``coalesce`` this keeps the upstream parallelism and cannot produce skewed files.

    One task writes each file and so takes in an n-th of all rows.  With few files the
    rows are first staged in many small compressed ones, which hold about half the
    bytes that a shuffle into ``n`` tasks would send.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) // n * n
    if parts <= n:
        df.repartition(n).write.mode("overwrite").parquet(path)
        return
    staged = run_dir(spark, "parts")
    df.repartition(parts).write.option("compression", "zstd").parquet(staged)
    # At this cost no two files share a partition, so there are enough of them for n even shares.
    with session_conf(spark, {FILE_OPEN_COST: spark.conf.get(MAX_PARTITION_BYTES)}):
        spark.read.parquet(staged).coalesce(n).write.mode("overwrite").parquet(path)

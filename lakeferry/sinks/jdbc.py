"""Database sinks over JDBC.

Spark's JDBC writer opens one connection per partition and inserts in
batches; the dialect of the target database issues ``CREATE TABLE`` from the
DataFrame schema when the table does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.sources.jdbc import JdbcConnection


def write_options(conn: JdbcConnection, table: str, batchsize: int = 10_000, num_partitions: int | None = None) -> dict[str, str]:
    """Writer options for one table; separate so they can be checked offline."""
    opts = {**conn.options(), "dbtable": table, "batchsize": str(batchsize)}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    return opts


def append_table(df: DataFrame, conn: JdbcConnection, table: str, batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Append every row, without de-duplication; the table is created if missing."""
    df.write.format("jdbc").options(**write_options(conn, table, batchsize, num_partitions)).mode("append").save()


def replace_table(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    keep_schema: bool = True,
) -> None:
    """Full refresh: the table ends holding exactly the rows of ``df``.

    With ``keep_schema`` the table is truncated rather than dropped, so its
    declared column types survive the refresh.
    """
    opts = write_options(conn, table, batchsize, num_partitions)
    if keep_schema:
        opts["truncate"] = "true"
    df.write.format("jdbc").options(**opts).mode("overwrite").save()

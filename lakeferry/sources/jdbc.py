"""Database tables over JDBC.

The connection record keeps credentials out of code: callers build it from
their own configuration.  A table is read whole; ``split`` spreads the read
over parallel range queries of one numeric column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """URL, driver class and connection properties of one database."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class Split:
    """Parallel read of ``column`` in ``partitions`` ranges between two bounds.

    The bounds only decide the range boundaries: rows below the lower bound
    fall in the first range, rows above the upper bound in the last, and rows
    with a null split value are read by the first range as well.
    """

    column: str
    lower: int
    upper: int
    partitions: int


def read_options(conn: JdbcConnection, table: str, split: Split | None = None, fetchsize: int = 10_000) -> dict[str, str]:
    """The reader options for one table; separate so they can be checked offline."""
    opts = {**conn.options(), "dbtable": table, "fetchsize": str(fetchsize), "preferTimestampNTZ": "true"}
    if split is not None:
        opts.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower),
            upperBound=str(split.upper),
            numPartitions=str(split.partitions),
        )
    return opts


def read_table(spark: SparkSession, conn: JdbcConnection, table: str, split: Split | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read every row and column of a database table."""
    return spark.read.format("jdbc").options(**read_options(conn, table, split, fetchsize)).load()

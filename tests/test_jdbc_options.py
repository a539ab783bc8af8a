"""JDBC reader and writer options and warehouse DDL, checked without a database."""

from __future__ import annotations

from pyspark.sql import types as T
from lakeferry.sinks.jdbc import write_options
from lakeferry.sinks.warehouse import warehouse_schema
from lakeferry.sources.jdbc import JdbcConnection, Split, read_options

# A made-up connection for the test; no database is contacted.
CONN = JdbcConnection("jdbc:oracle:thin:@//db.example:1521/svc", "oracle.jdbc.OracleDriver", {"user": "etl", "password": "not-a-real-secret"})

SCHEMA = T.StructType(
    [
        T.StructField("CUSTID", T.LongType()),
        T.StructField("AMOUNT", T.DoubleType()),
        T.StructField("FLAG", T.BooleanType()),
        T.StructField("CREATEDATE", T.TimestampNTZType()),
        T.StructField("DAY", T.DateType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("RATE", T.DecimalType(10, 2)),
        T.StructField("N", T.IntegerType()),
    ]
)


def test_split_read_options():
    opts = read_options(CONN, "CORE_CONTRACTS", Split("CUSTID", 1_000_000_000, 3_000_000_000, 8))
    assert opts["partitionColumn"] == "CUSTID" and opts["numPartitions"] == "8"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1000000000", "3000000000")
    assert opts["dbtable"] == "CORE_CONTRACTS" and opts["driver"] == "oracle.jdbc.OracleDriver"
    assert opts["preferTimestampNTZ"] == "true"
    assert "partitionColumn" not in read_options(CONN, "CORE_CONTRACTS")


def test_write_options():
    opts = write_options(CONN, "JOINED", batchsize=5000, num_partitions=4)
    assert (opts["dbtable"], opts["batchsize"], opts["numPartitions"]) == ("JOINED", "5000", "4")


def test_warehouse_schema_stores_doubles_as_decimals():
    stored = warehouse_schema(SCHEMA)
    assert stored["AMOUNT"].dataType == T.DecimalType(19, 4)
    assert stored["CUSTID"].dataType == T.LongType()

"""Typed warehouse tables.

A warehouse table is created once from a dataset's schema, with doubles as
``decimal(19,4)`` like the ``NUMBER(19,4)`` columns of the target database;
loads then append to it or replace its contents.  ``LakeWarehouse`` keeps
tables as Parquet folders under one root (usable anywhere Spark can write);
``JdbcWarehouse`` targets a database through Spark's JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.functions.warehouse_types import target_type
from lakeferry.sinks.jdbc import append_table, replace_table
from lakeferry.sources.files import read_if_present
from lakeferry.sources.jdbc import JdbcConnection, read_table


def warehouse_schema(schema: T.StructType) -> T.StructType:
    """The stored schema: doubles become ``decimal(19,4)``, other types are kept."""
    fields = []
    for f in schema.fields:
        dtype = T.DecimalType(19, 4) if f.dataType.simpleString() in ("double", "float") else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def create_table_ddl(table: str, schema: T.StructType) -> str:
    """``CREATE TABLE`` text for the target database: quoted names, source order, no constraints."""
    cols = ", ".join(f'"{f.name}" {target_type(f.dataType)}' for f in schema.fields)
    return f"CREATE TABLE {table} ({cols})"


def _aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class LakeWarehouse:
    """Warehouse tables stored as Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType | None:
        found = read_if_present(self.spark, self.path(table))
        return None if found is None else found.schema

    def create_if_missing(self, table: str, schema: T.StructType) -> T.StructType:
        """Create an empty table from ``schema`` unless it exists; return the table's schema."""
        existing = self.schema(table)
        if existing is not None:
            return existing
        stored = warehouse_schema(schema)
        self.spark.createDataFrame([], stored).write.mode("errorifexists").parquet(self.path(table))
        return stored

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows; a missing table is created by this write with the typed schema."""
        stored = self.schema(table) or warehouse_schema(df.schema)
        _aligned(df, stored).write.mode("append").parquet(self.path(table))

    def replace(self, table: str, df: DataFrame, typed: bool = True) -> None:
        """Make the table hold exactly ``df``; ``typed=False`` keeps Spark's own types."""
        stored = self.schema(table) or (warehouse_schema(df.schema) if typed else df.schema)
        _aligned(df, stored).write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


class JdbcWarehouse:
    """Warehouse tables in a database reached over JDBC."""

    def __init__(self, spark: SparkSession, conn: JdbcConnection):
        self.spark = spark
        self.conn = conn

    def create_if_missing(self, table: str, schema: T.StructType) -> T.StructType:
        """Create the table from ``schema`` unless it exists (an empty append creates it)."""
        stored = warehouse_schema(schema)
        empty = self.spark.createDataFrame([], stored)
        empty.write.format("jdbc").options(**self.conn.options(), dbtable=table).mode("append").save()
        return read_table(self.spark, self.conn, table).schema

    def append(self, table: str, df: DataFrame) -> None:
        stored = self.create_if_missing(table, df.schema)
        append_table(_aligned(df, stored), self.conn, table)

    def replace(self, table: str, df: DataFrame, typed: bool = True) -> None:
        replace_table(_aligned(df, warehouse_schema(df.schema)) if typed else df, self.conn, table)

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.conn, table)

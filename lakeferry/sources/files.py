"""File-based sources.

Schemas are declared for text formats (JSON, CSV) so that inference never
reorders fields or guesses types from a sample; Parquet carries its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a staged Parquet dataset (one path or several with one schema)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extracted source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines with a declared schema; undeclared fields are ignored.

    A document that does not match the schema reads as nulls rather than
    failing the job (PERMISSIVE mode).
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Read every part file of a CSV export that has a header line.

    The header of each part is skipped, an empty field reads as null and the
    declared schema types every column.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def file_manifest(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """List the data files below ``path`` recursively: ``(path, length, modified)``.

    Only file metadata is read (the ``binaryFile`` source with the content
    column pruned).  Hidden files and folders whose names start with ``_`` or
    ``.`` -- commit markers, checksums and uncommitted attempts -- are skipped
    by the file index itself.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    return reader.load(path).select(
        F.col("path"), F.col("length"), F.col("modificationTime").alias("modified")
    )

"""Cut lineage by writing a table to the shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, read from there.

    Every later use reads the files, so a lost executor costs a re-read and
    not a recomputation of what came before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

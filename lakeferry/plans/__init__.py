"""Jobs: DataFrame transforms for each flow, and runners of ``(spark, folder)``.

A runner reads the extracted source tables from ``folder`` (one Parquet
dataset per table), stages what it writes below the session's shared folder
and returns the result as a DataFrame.
"""

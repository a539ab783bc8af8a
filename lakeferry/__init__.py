"""lakeferry: batch and streaming ETL building blocks on Spark DataFrames.

The library copies source tables into a Parquet lake, enriches and validates
them, flattens nested JSON price responses into rows and loads the results into
typed warehouse tables.  Every transform is a function of DataFrames or Columns,
so Catalyst plans the whole job; all I/O lives in ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"

"""Writers: Parquet and CSV datasets, per-key JSON landing, database tables."""

"""Models fitted on the tables. Each is stored as a small Parquet table and can be reloaded."""

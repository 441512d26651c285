"""Table sources: typed Parquet and CSV reading with schema checks."""

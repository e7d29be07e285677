"""Writing reports and tables: TSV reports, hour-stamped Parquet and hour-replacing tables."""

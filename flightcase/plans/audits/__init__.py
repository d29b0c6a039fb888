"""Data quality checks for deliveries and stored tables, since Parquet enforces no constraints."""

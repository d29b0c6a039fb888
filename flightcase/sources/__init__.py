"""Readers and writers for CSV deliveries, Parquet tables and relational databases."""

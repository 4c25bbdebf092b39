"""Readers and writers for raw CSV files, Parquet tables, reports and persisted state."""

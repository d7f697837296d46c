"""Readers and writers: Parquet tables, landed CSV files and file listings."""

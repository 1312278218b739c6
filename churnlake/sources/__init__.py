"""Readers and writers: Parquet layers, CSV files, relational source tables, message topics and bronze JSON lines."""

"""Readers and writers: Parquet tables, text, CSV, JSON lines and JDBC."""

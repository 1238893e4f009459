"""Readers and writers: Parquet tables, CSV records from physical lines, text and CSV files."""

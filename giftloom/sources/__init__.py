"""Readers and writers: CSV exports, ID lists, Parquet tables and JSON logs."""

"""Readers and writers: Parquet tables, raw CSV lines, box files, point dumps."""

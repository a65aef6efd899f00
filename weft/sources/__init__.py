"""Readers: CSV, JSON, Parquet tables, numbered text lines, value dictionaries, value lists and sequences."""

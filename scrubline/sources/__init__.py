"""Readers and writers for CSV, JSON, text, Parquet and ORC."""

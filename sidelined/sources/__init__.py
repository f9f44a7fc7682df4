"""Readers and writers for Parquet tables, CSV files, request bodies and tables that support upserts."""

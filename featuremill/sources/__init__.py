"""Readers and writers for Parquet tables, CSV datasets, text file directories and tables upserted by key."""

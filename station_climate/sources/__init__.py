"""Readers: parquet tables, the station roster, landed documents, downloads, CSV."""

"""Readers for Parquet tables, JSON pages, CSV exports and the open-data portal."""

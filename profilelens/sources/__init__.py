"""Readers for the Parquet tables and the CSV export, and writers for incremental tables."""

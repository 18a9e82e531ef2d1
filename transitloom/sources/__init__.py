"""Readers and writers for stored tables, the portal catalog, zip archives, and CSV and Parquet outputs."""

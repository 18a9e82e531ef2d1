"""Idempotent end-to-end jobs that take directories and dates and write their outputs."""

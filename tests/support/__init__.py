"""Shared test data builders and pure-Python reference implementations."""

from datetime import date

MONDAY = date(2026, 10, 26)

"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Rows may be duplicated or arrive days late, and late data must not be dropped, so these jobs set no watermark.
Their state is kept small instead: it holds keys and running aggregates, never archives or documents.
"""

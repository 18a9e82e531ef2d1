"""DataFrame transformations for the daily run and the network report.

Every operator processes all feeds at once, including the feed key in each join and grouping key.
"""

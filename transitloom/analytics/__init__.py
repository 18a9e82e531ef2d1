"""Analyses built on the operators: feed quality, supply, overlap, geography, networks and models."""

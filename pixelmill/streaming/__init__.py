"""Structured Streaming queries that keep output tables up to date."""

"""Readers and writers: input tables, batch files, CSV files, models and output tables."""

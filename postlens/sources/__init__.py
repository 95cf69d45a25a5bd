"""Batch and streaming sources and sinks: Parquet tables, CSV exports,
snapshot folders picked by modification time, and the post message topic."""

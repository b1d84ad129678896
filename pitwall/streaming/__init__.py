"""Restartable Structured Streaming jobs that land feed data as Parquet tables."""

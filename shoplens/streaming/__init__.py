"""Incremental jobs on Structured Streaming: window refresh, member ingestion, hourly sales."""

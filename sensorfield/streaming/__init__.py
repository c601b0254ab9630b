"""Incremental versions of ingestion, hotspot reporting and drift, on Structured Streaming."""

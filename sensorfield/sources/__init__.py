"""Readers: clean views of stored tables and tolerant ingestion of uploaded CSV lines."""

"""Structured Streaming forms of the ingest and daily report jobs."""

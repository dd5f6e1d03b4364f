"""Structured Streaming jobs: trip ingest and continuously updated metric tables."""

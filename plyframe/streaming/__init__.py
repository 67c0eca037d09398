"""Structured Streaming jobs: incremental ingest and continuously updated counts."""

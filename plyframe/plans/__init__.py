"""End-to-end jobs: ingest into the games table, refresh it, and run reports."""

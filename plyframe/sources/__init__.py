"""Readers: project tables, PGN text and uploaded archive files."""

"""Parquet tables with atomic commits, and shared scratch storage."""

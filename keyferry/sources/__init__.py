"""Readers for source tables, change feeds and operational logs."""

"""Bulk copy relational tables to a keyed target, sync it from a CDC log, and validate it against the source."""

__version__ = "0.1.0"

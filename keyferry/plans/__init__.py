"""Restartable batch jobs that combine sources, operators and storage."""

"""Parquet tables with atomic commits, and scratch storage for jobs."""

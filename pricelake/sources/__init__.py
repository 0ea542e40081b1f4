"""Data sources: stored input tables and the price service."""

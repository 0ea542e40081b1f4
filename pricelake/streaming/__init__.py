"""Structured Streaming jobs that update lake tables as files arrive."""

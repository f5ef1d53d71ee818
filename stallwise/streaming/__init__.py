"""Structured Streaming jobs that update tables as export files arrive."""

"""Structured Streaming jobs that update metrics, segments and alerts as new files arrive."""

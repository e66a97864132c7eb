"""Structured Streaming jobs that incrementally update stored tables as new log files arrive."""

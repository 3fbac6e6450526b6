"""Streaming jobs that incrementally update tables as new source files arrive."""

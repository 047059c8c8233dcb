"""Structured Streaming jobs that incrementally update tables from the ticket change feed."""

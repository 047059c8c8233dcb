"""Data sources and sinks: input tables, prediction logs and output storage."""

"""Incident-operations analytics on Apache Spark: warehouse, reports, forecasts and streaming."""

"""Metrics for the operations and management dashboards."""

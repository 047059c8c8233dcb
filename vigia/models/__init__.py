"""Incident-level models: deadline risk, duration, regimes and themes."""

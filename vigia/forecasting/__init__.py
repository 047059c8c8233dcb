"""Incident volume time series and forecasts by day, shift, regime and priority."""

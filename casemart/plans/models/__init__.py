"""Fitted models, estimates and forecasts."""

"""Epidemic time series per site and per country."""

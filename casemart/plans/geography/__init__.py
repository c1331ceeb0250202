"""Geospatial analysis of the epidemic."""

"""Ingest CSV files into typed tables."""

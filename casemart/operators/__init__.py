"""Reusable transformations: each takes DataFrames and returns DataFrames."""

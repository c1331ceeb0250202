"""Incremental table updates and historical queries based on a change log."""

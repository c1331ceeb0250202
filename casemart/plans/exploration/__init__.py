"""Exploratory analysis of the observations as reported: previews, profiles, rankings and samples."""

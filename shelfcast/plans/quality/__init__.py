"""Profiling and data quality jobs for the input tables."""

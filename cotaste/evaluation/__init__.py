"""Recommendation quality metrics and diagnostics for input data that distorts the results."""

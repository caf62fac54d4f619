"""Keyword map maintenance: coverage gaps, data quality checks and label suggestions."""

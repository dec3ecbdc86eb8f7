"""Reusable DataFrame operators: cleansing, history, keys and quality checks."""

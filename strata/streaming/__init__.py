"""Structured Streaming loads of delivered CSV lines."""

"""Schemas, readers for raw extracts and landing files, and the warehouse store."""

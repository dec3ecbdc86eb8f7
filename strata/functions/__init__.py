"""Column expressions used by the cleansing rules."""

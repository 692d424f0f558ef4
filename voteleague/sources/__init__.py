"""Reading, validating and storing league exports and lookup tables."""

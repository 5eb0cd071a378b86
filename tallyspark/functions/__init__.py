"""Column expressions: parsing, splitting, matching and formatting."""

"""Column expressions for text cleaning, page fields, booking IDs and local dates and times."""

"""Data sources: input tables, the city list, the weather API and landing zone files."""

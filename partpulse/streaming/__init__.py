"""The catalog, demand, offer and discovery jobs over arriving data."""

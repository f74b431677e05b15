"""Column expressions: parsing, geometry, space-time cells and their SQL registrations."""

"""Column expressions shared by the operators: parsing, flags, bands, numbers, measures."""

"""Table-level steps of the loan pipeline, each a DataFrame -> DataFrame function."""

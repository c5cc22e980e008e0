"""Reading the delivered tables and files, and writing tables, reports and extracts."""

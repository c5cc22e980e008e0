"""Reports, dashboard datasets, analytics and the end-to-end jobs over the loan tables."""

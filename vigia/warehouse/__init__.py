"""Bronze, silver and gold layers, with data quality rules and publishing."""

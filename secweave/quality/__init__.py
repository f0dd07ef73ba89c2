"""Data-quality checks, check suites, and reports on the data and on historical check results."""

"""Data quality checks that return diagnostic rows, and suites that assign each check a status."""

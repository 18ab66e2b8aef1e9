"""Fetched track jobs: JSON Lines to CSV and typed tables, data quality checks, and change history."""

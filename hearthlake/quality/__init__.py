"""Data quality checks and repairs for landed pages, raw captures and catalog entries."""

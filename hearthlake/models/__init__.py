"""Spark ML models, trained on all rows that are not held out for testing."""

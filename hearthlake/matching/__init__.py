"""Listing matching: entity resolution across listing ids, and similarity search."""

"""Approximate multi-day aggregations using mergeable, bounded-size sketches."""

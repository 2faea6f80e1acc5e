"""Listing history across captures: versions, changes and relistings.

Rows are deduplicated to one per listing and capture before windowing by listing. Window partition
size is therefore bounded by the number of captures, even if the data is heavily skewed to one id.
"""

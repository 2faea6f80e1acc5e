"""Dashboard views: filtered metrics, listings, distributions, trends and maps."""

"""Market analysis: price indexes, valuation, time on market and spatial price patterns."""

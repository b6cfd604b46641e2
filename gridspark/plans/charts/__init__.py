"""Jobs that compute chart data."""

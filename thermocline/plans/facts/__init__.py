"""facts jobs."""

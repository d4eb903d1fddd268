"""feed jobs."""

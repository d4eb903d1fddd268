"""crossdomain jobs."""

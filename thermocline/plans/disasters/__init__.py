"""disasters jobs."""

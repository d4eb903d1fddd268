"""Structured Streaming jobs: the station feed and landed series files."""

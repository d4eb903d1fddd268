"""Landing raw files in bronze and incremental ingestion of newly landed files."""

"""End-to-end refresh of the bronze, silver and gold layers."""

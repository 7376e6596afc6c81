"""Parse captured responses into typed records and run data quality checks on them."""

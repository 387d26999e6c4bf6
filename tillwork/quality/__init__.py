"""Data quality checks for marts, loads and event tracking data."""

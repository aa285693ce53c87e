"""Data-quality checks for the endpoint, loads, fact tables and weather stations."""

"""Analytical reports on the warehouse's weather data."""
